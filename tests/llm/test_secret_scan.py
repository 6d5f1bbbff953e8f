"""Secret spans against a plain scan by the stated patterns; every credential here is made up."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from dockpulse.llm.secret_scan import base_spans, find_secrets, redact_secrets, redact_text, scan_text, secret_report
from tests.llm.rows import ODD_TEXTS, documents

KEY_ID = "AKIA" + "Q7" * 8
KEY_TEXT = "wJalr7XUtnFEMI9K7MDENGbPxRfiCYzEXAMPLEKE"


def plain_spans(text: str) -> set:
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = {("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6}
    found |= {("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20}
    return found | {("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24}


PIECES = ["password", "TOKEN", "Api_Key", "toKen", "secret", "=", ":", " ", '"', "abc", "AKIA", "Z9" * 8, "0f" * 12, "x", "\n", "é"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14))
def test_base_spans_match_plain_scan(pieces):
    text = "".join(pieces)
    assert set(base_spans(text)) == plain_spans(text)


def test_weak_parts_need_their_complement():
    alone = f"some text {KEY_TEXT} more text, see https://vault.example.net/v1"
    assert scan_text(alone) == []
    together = f"id {KEY_ID} then {KEY_TEXT} at https://vault.example.net/v1"
    assert [s[0] for s in scan_text(together)] == ["access", "key", "endpoint"]
    assert [s[0] for s in scan_text(f"id {KEY_ID}\n\nthen {KEY_TEXT}")] == ["access"]  # another scope
    assert [s[0] for s in scan_text(f"id {KEY_ID} {'far ' * 100} {KEY_TEXT}")] == ["access"]


def test_settings_next_to_an_access_identifier():
    for name in ("AWS_SECRET_ACCESS_KEY", "secret_key"):
        for equals in ("=", " = ", '="'):
            text = f"AWS_ACCESS_KEY_ID={KEY_ID}\n{name}{equals}{KEY_TEXT}\n"
            assert redact_text(text) == f"AWS_ACCESS_KEY_ID=[access]\n{name}{equals}[key]\n"
    assert scan_text(f"AWS_SECRET_ACCESS_KEY={KEY_TEXT}") == []


def test_report_and_redaction(spark):
    texts = [*ODD_TEXTS, f"id {KEY_ID} then {KEY_TEXT}.", "password = hunter22!", "é token: '" + "0a" * 12 + "'"]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r for r in secret_report(docs).collect()}
    assert [tuple(rows[i])[1:4] for i in range(len(texts))] == [(0, 0, 0)] * len(ODD_TEXTS) + [(0, 1, 0), (1, 0, 0), (1, 0, 1)]
    assert rows[len(texts) - 1]["spans"] == "assign:2:34,hex:10:34"
    clean = redact_secrets(docs)
    assert clean.schema == docs.schema
    got = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert [got[i] for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert [got[i] for i in range(len(ODD_TEXTS), len(texts))] == ["id [access] then [key].", "[assign]!", "é [assign]'"]
    assert find_secrets(docs).select("row.result", "result.spans").count() == len(texts)
    assert secret_report(docs.limit(0)).count() == 0
