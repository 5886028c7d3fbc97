"""All credentials in this file are fake test data."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spindlewatch.llm import queries
from spindlewatch.llm.secrets import (
    BASE_RULES,
    RULES,
    SecretRule,
    redacted,
    with_secrets,
)
from spindlewatch.llm.trigrams import (
    ANY_TEXT,
    all_of,
    any_of,
    search,
    trigram_index,
    trigram_query,
)
from tests.llm import made_up
from tests.llm.made_up import collect_column

EXAMPLES = {
    "assign": "Api_Key' :  'made-up-value",
    "access": "AKIA" + "X" * 16,
    "hex": "0f" * 12,
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 10,
    "stripe": "sk_live_" + "X" * 16,
    "google": "AIza" + "X" * 35,
    "jwt": ".".join(["eyJ" + "X" * 8] * 3),
    "bearer": "Bearer " + "X" * 24,
    "url_login": "://nobody:made-up@",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nXXXX\n-----END RSA PRIVATE KEY-----",
}
# Simplified base rules: match greedily, then filter by minimum length.
REFERENCE_BASE_RULES = (
    BASE_RULES[0],
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", "[0-9a-f]+", 0, 24),
)


def full_scan(text, rules=(*REFERENCE_BASE_RULES, *RULES[len(BASE_RULES) :])):
    spans = [
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def matches_query(query, text):
    matches = (
        term in text.lower() if isinstance(term, str) else matches_query(term, text)
        for term in query.terms
    )
    return all(matches) if query.needs_all else any(matches)


def test_trigram_queries_match_hand_derived_values():
    assert trigram_query("AKIA[A-Z]+") == all_of(["aki", "kia"])
    assert trigram_query("ab[cd]e.*xyz") == all_of(
        [any_of([all_of(["abc", "bce"]), all_of(["abd", "bde"])]), all_of(["xyz"])]
    )
    assert trigram_query("(ab){2,}") == all_of(["aba", "bab"])


@pytest.mark.parametrize(
    "pattern",
    [
        "[0-9a-f]{24,}",
        "abc|x",
        "(abc)?",
        "(abc)*",
        r"abc\p{L}",
        "[a[bc]]def",
        "[a&&b]cde",
    ],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert trigram_query(pattern) == ANY_TEXT


def test_only_hex_rule_requires_full_scan():
    assert [rule.kind for rule in RULES if trigram_query(rule.pattern) == ANY_TEXT] == [
        "hex"
    ]


PATTERNS = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "[ab]", "[^a]", ".", "[a-z]", "é"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{4,5}"]),
    ),
    max_leaves=8,
)


@given(st.data(), PATTERNS)
def test_trigram_query_has_no_false_negatives(data, pattern):
    assert matches_query(
        trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="aBbcéz ")),
    )


def test_trigram_index_narrows_search_to_candidates(spark):
    index_df = trigram_index(
        made_up.make_documents(spark, ["AKIA", "kia aki", "akira", "ab", None])
    )
    assert {bytes(row.trigram) for row in index_df.collect()} >= {
        b"aki",
        b"a a",
        b"ira",
    }
    assert search(index_df, {"access": trigram_query("AKIA")}).count() == 2


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_spans_match_full_scan(spark, max_broadcast_rows):
    rng = random.Random(0)
    parts = [
        *EXAMPLES.values(),
        "token=",
        "TOKEN: ",
        "ſecret=",
        "abc",
        "0123456789ab",
        "AKIA",
        " ",
        "😀İ",
        "\n",
        '"',
    ]
    texts = [
        None,
        "",
        "token=token: abcdefgh",
        "0f" * 11 + "0",
        ("0f" * 12 + " é ") * 3000,
        *EXAMPLES.values(),
    ]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(300)]
    input_df = made_up.make_documents(spark, texts).withColumns(
        {"secrets": F.lit(1), "text_key": F.lit(2)}
    )
    scanned_df = with_secrets(input_df, max_broadcast_rows=max_broadcast_rows)
    assert scanned_df.columns == input_df.columns
    assert collect_column(scanned_df, "secrets") == list(map(full_scan, texts))
    assert all(
        (kind, 0, len(text)) in full_scan(text) for kind, text in EXAMPLES.items()
    )


def test_persisted_index_supports_new_rules(spark, folder):
    docs_df = made_up.make_documents(spark, ["PIN 1234", "pin code"])
    index_df = folder.write("index", trigram_index(docs_df))
    assert collect_column(
        with_secrets(docs_df, [SecretRule("pin", r"PIN \d+")], index_df), "secrets"
    ) == [[("pin", 0, 8)], []]


def test_redaction_merges_overlapping_spans(spark):
    texts = [
        f"😀 token = {'0f' * 20}, then {EXAMPLES['access']}",
        f"{'0f' * 12} é",
        "clean",
        "",
        None,
    ]
    scanned_df = with_secrets(made_up.make_documents(spark, texts))
    redacted_df = scanned_df.withColumn(
        "text", redacted(F.col("text"), F.col("secrets"), "#")
    )
    assert collect_column(redacted_df, "text") == [
        "😀 #, then #",
        "# é",
        "clean",
        "",
        None,
    ]


def test_fully_redacts_private_keys_across_formats(spark):
    begin, end = (f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END"))
    body = ["XXXX/X+X" * 8] * 400 + ["XX=="]
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,XXXX", ""]
    separators = ["\n", "\r\n", "\\n", "\\\\n", "\n    ", "\n# ", '\\n" +\n  "']
    keys = [
        sep.join([begin, *head, *body, *tail])
        for sep in separators
        for head in ([], headers)
        for tail in ([], [end])
    ]
    texts = [
        f'key: "{key}"; then prose.'
        for key in [*keys, *(key.replace("/", "\\/") for key in keys)]
    ]
    scanned_df = with_secrets(made_up.make_documents(spark, texts))
    assert set(
        collect_column(
            scanned_df.withColumn(
                "text", redacted(F.col("text"), F.col("secrets"), "#")
            ),
            "text",
        )
    ) == {'key: "#"; then prose.'}


def test_avoids_shuffle_when_candidates_exceed_broadcast_limit(spark, capsys):
    with_secrets(
        made_up.make_documents(spark, EXAMPLES.values()), max_broadcast_rows=0
    ).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_secret_spans_match_full_scan_on_sample_data(
    spark, medium_data, sample_documents
):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    def build_expected_row(row):
        base_spans = full_scan(row["text"], REFERENCE_BASE_RULES)
        counts = [
            sum(kind == rule.kind for kind, _, _ in base_spans) for rule in BASE_RULES
        ]
        return (
            row["doc_id"],
            *counts,
            sha256(format_spans(base_spans).encode()).hexdigest(),
            format_spans(full_scan(row["text"])),
        )

    rows = queries.secret_spans(spark, medium_data).collect()
    assert sorted(map(tuple, rows)) == sorted(map(build_expected_row, sample_documents))
    assert any(row.spans for row in rows)
