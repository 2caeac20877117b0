"""Jobs that write reports write exactly the lines they describe."""

import os
import tempfile

from spindle.plans import records


def test_written_reports(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp()
    totals = records.fragment_totals(spark, base, target=os.path.join(out, "fragments"))
    written = sorted(r.value for r in spark.read.text(os.path.join(out, "fragments")).collect())
    expected = sorted(f"{r.letter}\t{r.int_sum}\t{r.double_sum:.6f}" for r in totals.collect())
    assert written == expected

    report = records.letter_totals_report(spark, base, target=os.path.join(out, "letters"))
    written = sorted(r.value for r in spark.read.text(os.path.join(out, "letters")).collect())
    assert written == sorted(r.line for r in report.collect())
    assert all(line.startswith("for: ") and line.endswith(" doubles") for line in written)

    lines = records.serialize_records(spark, base, target=os.path.join(out, "records"))
    written = sorted(r.value for r in spark.read.text(os.path.join(out, "records")).collect())
    assert written == sorted(r.line for r in lines.collect())


def test_written_split_sets_are_complete_and_sorted(spark, data_dir):
    from spindle.plans import ratings

    base = os.path.join(data_dir, "odd")
    out = os.path.join(tempfile.mkdtemp(), "folds")
    rows = ratings.kfold_splits(spark, base, target=out)
    for fold in (1, 3):
        for split in ("train", "test"):
            folder = os.path.join(out, f"fold={fold}", f"split={split}")
            files = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
            lines = []
            for name in files:
                with open(os.path.join(folder, name)) as fh:
                    lines += [line.rstrip("\n").split("\t") for line in fh]
            expected = rows.where(f"fold = {fold} AND split = '{split}'").count()
            assert len(lines) == expected
            keys = [(int(u) if u else -1, int(i) if i else -1) for u, i, *_ in lines]
            assert keys == sorted(keys)
