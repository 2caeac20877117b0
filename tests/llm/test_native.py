"""Chat formatting, licence notices and credential scans against plain Python."""

import hashlib
import re

from spindle.llm.chat import PARTS, chat_digests, format_chats, read_chats
from spindle.llm.licences import scan_licences
from spindle.llm.secrets import find_secrets, mask_secrets

CHAT = f"conv_id long, turn int, role string, parts {PARTS}, formatted string"


def said(text):
    return [("text", text, None, None)]


def test_chats_read_back_exactly(spark):
    # made-up turns with control strings, escapes and odd rows
    rows = [(1, 2, "assistant", said("<|end|>\\b\\l<"), ""), (1, 1, "user", said("a<"), ""),
            (1, 3, "assistant", said(None), ""), (2, None, None, None, ""), (2, 0, "<|text|>", said("|>x\n"), ""),
            (3, 0, "user", [("text", "see <", "", None), ("text", "|image|>", "", None), ("image", None, "cat.png", 2.0),
                            ("audio", "", "a.wav", 3.1), ("chart", None, None, None)], "")]
    chats = format_chats(spark.createDataFrame(rows, CHAT))
    got = {r.conv_id: r for r in read_chats(chats).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "a<"), ("assistant", "<|end|>\\b\\l<"), ("assistant", "")]
    assert got[1].learned == ["<|end|>\\b\\l<", ""]
    assert [tuple(t) for t in got[2].turns] == [("", ""), ("<|text|>", "|>x\n")]
    assert got[3].turns[0].text == "see <|image|>"
    assert [tuple(a) for a in got[3].attachments] == [
        ("image", "cat.png", 512), ("audio", "a.wav", 78), ("document", None, 600)]
    digest = {r.conv_id: r for r in chat_digests(chats).collect()}
    assert digest[1].turns_sha256 == hashlib.sha256(
        b"user\na<\nassistant\n<|end|>\\b\\l<\nassistant\n\n").hexdigest()
    assert digest[1].loss_chars == 12 and digest[2].loss_chars == 0
    assert format_chats(spark.createDataFrame([], CHAT)).count() == 0


def test_licences(spark):
    rows = [(1, "Some text.\nReleased under the MIT License.\nmore"), (2, "released under  the MIT-license"),
            (3, "The MIT campus"), (4, None), (5, ""), (6, "x\n\nThis work is licensed under the\nGNU General Public "
             "License, version 3.\n\ny"), (7, "Licensed under CC BY-NC 4.0.\n" * 3), (8, "word " * 20000)]
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in got if r.similarity == 1} == {
        (1, "MIT"), (2, "MIT"), (6, "GPL-3.0"), (7, "CC-BY-NC-4.0")}
    assert {r.doc_id for r in got} == {1, 2, 6, 7}


BASE = [("assign", r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A, 12),
        ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16)]


def plain_spans(text):
    out = []
    for n, (kind, pattern, flags, least) in enumerate(BASE):
        for m in re.finditer(pattern, text or "", flags):
            if len(m[2] if kind == "assign" else m[0]) >= least:
                out.append((m.start(), n, m.end(), kind))
    return sorted(out)


def test_secrets_match_plain_patterns(spark):
    # all values are made up for the test
    live, common = "aB3" * 9, "0123456789abcdef" * 2
    texts = [f"é😀 token = '{live}' and\n {common}", f"password=short secret: {'x' * 12}", "AKIA" + "A1" * 7 + " AKIA12",
             f"{common} {common}", f"API_KEY : \"{common}\"", "token = password = abcdefghijklmnop", None, "",
             "deadbeef" * 3 + "g" + "cafe" * 3, f"bare {'Zz9' * 10} here", "ab" * 40000, common]
    rows = [(i, t, f"owner{i}", "clash") for i, t in enumerate(texts)] + [(3, texts[3], "owner3", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, spans string")
    got = find_secrets(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        base = [(s.start, s.kind_no, s.end, s.kind) for s in row.spans if s.kind != "opaque"]
        assert base == plain_spans(texts[row.doc_id])
    spans = {r.doc_id: r.spans for r in got}
    assert [s.live for s in spans[0] if s.kind == "hex"] == [False]  # held by four owners
    assert [s.kind for s in spans[9]] == ["opaque"]
    masked = {r.doc_id: r for r in mask_secrets(docs).collect()}
    assert masked[0].text == f"é😀 [secret]' and\n {common}" and masked[0].spans == "clash"
    assert masked[9].text == "bare [secret] here" and masked[6].text is None and masked[3].text == texts[3]
    assert find_secrets(docs.limit(0)).count() == 0
