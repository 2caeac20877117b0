from spindle.__main__ import JOBS, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(JOBS)
    assert all(callable(job) for job in JOBS.values())
