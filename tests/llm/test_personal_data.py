"""All addresses, numbers, keys and handles in this file are synthetic test data."""

import re
import sys

import pyarrow as pa

from skysieve.llm.identifiers import Tokens, find_seed_mentions
from skysieve.llm.personal_data import (
    BootstrapSettings,
    find_personal_data,
    redact_personal_data,
)
from tests.llm import corpora
from tests.llm.corpora import make_corpus_df


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1])) % 10
        == 0
    )


def plain_seeds(text: str) -> list[tuple[int, int, str]]:
    """Find seed spans with unoptimised reference regexes, ordered by start and then by kind."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    spans = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = [*map(int, re.findall("[0-9]", match[0]))]
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((*match.span(), kind))
    return sorted(spans, key=lambda span: span[0])


def test_seed_mentions_match_reference_regexes(generator):
    parts = [
        *"@..+- ()_aé\n",
        "1.2",
        ".25",
        "256",
        "007",
        "4111",
        "11111",
        "0000",
        "b.c",
        "+49",
    ]
    seen_kinds = set()
    for _ in range(30_000):
        text = "".join(generator.choices(parts, k=generator.randint(1, 24)))
        assert sorted(find_seed_mentions(text)) == sorted(
            expected := plain_seeds(text)
        ), text
        seen_kinds |= {kind for *_, kind in expected}
    assert seen_kinds == {"email", "ip", "card", "phone"}


def test_long_character_runs_are_scanned_in_linear_time():
    text = f"{'a' * 10**6} {'7' * 10**6} {'0' * 10**4}.1.2.3 a@b.example"
    assert [kind for *_, kind in find_seed_mentions(text)] == ["email", "ip"]


def test_batch_tokenization_matches_reference_regex(generator):
    token_pattern = re.compile(r"[^\W_]+(?:[-._/:@+][^\W_]+)*")
    common_tokens = {"ab", "é", "7", "abς"}
    parts = [*"-._/:@+ ,\n\0éÉİΣß²😀𝒜\u0301", "ab", "AB", "7"]
    random_texts = [
        "".join(generator.choices(parts, k=generator.randint(0, 24)))
        for _ in range(5000)
    ]
    all_characters = "".join(
        chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000
    )
    for texts in (random_texts, [all_characters], ["", "?!"], [""], []):
        tokens = Tokens(pa.array(texts, pa.string()))
        uncommon_mentions = tokens.uncommon(pa.array(sorted(common_tokens)))
        assert [
            [mention[:2] for mention in mentions] for mentions in uncommon_mentions
        ] == [
            [
                match.span()
                for match in token_pattern.finditer(text)
                if match[0].lower() not in common_tokens
            ]
            for text in texts
        ]
        text_indices, terms = tokens.vocabulary()
        assert sorted(zip(text_indices, terms.to_pylist())) == sorted(
            {
                (n, word.lower())
                for n, text in enumerate(texts)
                for word in token_pattern.findall(text)
            }
        )


def test_common_tokens_add_no_python_calls():
    def count_calls(repeats: int) -> int:
        texts = pa.array([f"{'Ask me or ask ' * repeats}jane.doe"])
        common_tokens = pa.array(["ask", "me", "or"])
        calls = []
        previous_profiler = sys.getprofile()
        sys.setprofile(lambda _, event, __: calls.append(event))
        try:
            mentions = [*Tokens(texts).uncommon(common_tokens)]
        finally:
            sys.setprofile(previous_profiler)
        assert mentions == [[(14 * repeats, 14 * repeats + 8, "identifier")]]
        return len(calls)

    assert count_calls(1) + 1000 > count_calls(50_000)


def test_bootstrapping_learns_identifiers_from_seed_patterns(spark):
    texts = [
        *(f"please ping user{n}@mail.example today" for n in range(60)),
        *(f"please ping QX-{n:05} today" for n in range(12)),
        "a file names QX-99999 alone",
        *(f"part number {n:04}-{n:04}-B fits" for n in range(30)),
        "part number 10.0.0.1 fits",
        *["rare words one@mail.example here", "rare words ZZ_77777_Z here"] * 50,
    ]
    documents_df = make_corpus_df(spark, list(enumerate(texts)))

    def find_identifiers(bootstrap: BootstrapSettings) -> set[str]:
        rows = find_personal_data(documents_df, bootstrap).collect()
        for row in rows:
            seeds = [
                (s.start, s.end, s.kind) for s in row.spans if s.kind != "identifier"
            ]
            assert seeds == plain_seeds(row.text)
        return {
            r.text[s.start : s.end]
            for r in rows
            for s in r.spans
            if s.kind == "identifier"
        }

    context_matches = {f"QX-{n:05}" for n in range(12)}
    assert find_identifiers(BootstrapSettings(iterations=1)) == context_matches
    assert find_identifiers(BootstrapSettings()) == context_matches | {"QX-99999"}


def test_redacts_handles_and_passwords_without_digits(spark):
    prose = [f"the {'ab' * n} is required" for n in range(1, 41)]
    cases = [
        *(
            (f"reach me at user{n}@mail.example", "reach me at [EMAIL]")
            for n in range(30)
        ),
        ("reach me at jane.doe", "reach me at [IDENTIFIER]"),
        *[("reach me at janedoe", "reach me at [IDENTIFIER]")] * 30,
        ("ask JaneDoe or jane.doe", "ask [IDENTIFIER] or [IDENTIFIER]"),
        ("password: correct-horse7", "password: [IDENTIFIER]"),
        (
            "password = swordfish\ntry swordfish",
            "password = [IDENTIFIER]\ntry [IDENTIFIER]",
        ),
        *((f"the user{n}@mail.example", "the [EMAIL]") for n in range(5)),
        *((text, text) for text in [*prose, "password: required", "a secret garden"]),
    ]
    documents_df = make_corpus_df(
        spark, [(n, text) for n, (text, _) in enumerate(cases)]
    )
    rows = sorted(redact_personal_data(documents_df).collect())
    assert [row.text for row in rows] == [redacted for _, redacted in cases]


def test_redaction_handles_edge_case_rows(spark, generator):
    cases = [
        (
            None,
            "😀 é a@b.example, 10.0.0.256 10.0.0.25.",
            "😀 é [EMAIL], 10.0.0.256 [IP].",
        ),
        (1, "pay 4111 1111 1111 1111\nor +1 (555) 555-0100", "pay [CARD]\nor [PHONE]"),
        (1, "root@10.0.0.1!", "[EMAIL]!"),
        (1, "root@10.0.0.1!", "[EMAIL]!"),
        (
            3,
            'API_KEY = "made0up1234" on 2024-01-31',
            'API_KEY = "[IDENTIFIER]" on 2024-01-31',
        ),
        *((2, text, text) for text in corpora.make_edge_case_texts(generator)),
    ]
    rows = redact_personal_data(
        make_corpus_df(spark, [case[:2] for case in cases])
    ).collect()
    assert sorted(repr(row[:2]) for row in rows) == sorted(
        repr(case[::2]) for case in cases
    )
    corpora.assert_extra_columns_kept(rows)


def test_empty_table(spark):
    assert find_personal_data(make_corpus_df(spark, [])).collect() == []
