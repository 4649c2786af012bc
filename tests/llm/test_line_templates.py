"""Test that recurring line templates are dropped and prose is kept. All log lines are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from swipewatch.llm.line_templates import TemplateConfig, drop_recurring_lines
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    make_document_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def clean_with_spark(spark, texts, **options):
    cleaned_df = drop_recurring_lines(
        create_documents_df(spark, make_document_rows(texts)), **options
    )
    return [row.text for row in cleaned_df.orderBy("doc_id").collect()]


def clean_reference(texts):
    """Drop recurring lines in pure Python, using the default rules."""

    def mask_line(line):
        masked = [
            "<*>" if re.search("[0-9@]|://", word) else word for word in words(line)
        ]
        return tuple(masked if len(masked) - masked.count("<*>") >= 2 else words(line))

    def get_keys(pattern):
        return [(len(pattern), pattern[:2], *field) for field in enumerate(pattern)]

    patterns = {mask_line(line) for text in texts for line in text.split("\n")}
    support = Counter(key for pattern in patterns for key in get_keys(pattern))

    def extract_template(pattern):
        shared = sorted(
            (support[key] for key in get_keys(pattern) if support[key] > 1),
            reverse=True,
        )
        min_shared = max(math.ceil(0.6 * len(pattern)), 4)
        if len(shared) < min_shared:
            return pattern
        return tuple(
            key for key in get_keys(pattern) if support[key] >= shared[min_shared - 1]
        )

    template_docs = defaultdict(dict)
    n_fixed = {}
    lengths = {}
    for text in texts:
        for pattern in filter(None, map(mask_line, text.split("\n"))):
            template = extract_template(pattern)
            template_docs[template][text], lengths[template] = True, len(pattern)
            n_fixed[template] = min(
                n_fixed.get(template, 99), len(pattern) - pattern.count("<*>")
            )

    word_counts = Counter(word for pattern in patterns for word in pattern)
    n_words = word_counts.total()
    n_lines = Counter()
    probs = Counter()
    for template, docs in template_docs.items():
        n_lines[lengths[template]] += len(docs)
    for pattern in patterns:
        probs[extract_template(pattern)] += math.prod(
            (word_counts[word] - 1) / n_words for word in pattern
        )

    def should_keep(line, text):
        template = extract_template(mask_line(line))
        expected_by_chance = n_lines[len(words(line))] * probs[template]
        min_docs = (
            3 if n_fixed.get(template, 0) >= 4 else max(3, 10 * expected_by_chance)
        )
        min_docs = 2 if n_fixed.get(template, 0) > 50 else min_docs
        return (
            len(template_docs[template]) < min_docs
            or next(iter(template_docs[template])) == text
        )

    return [
        "\n".join(line for line in text.split("\n") if should_keep(line, text))
        for text in texts
    ]


def test_random_lines_match_reference(spark):
    rng = random.Random(0)

    def make_line():
        tokens = rng.choices([*"abcdefg", "7", "x@y"], k=rng.choice([0, 1, 3, 5, 6, 7]))
        return rng.choice([" ", "\t", "  "]).join(tokens)

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 6))) for _ in range(700)
    ]
    expected = clean_reference(texts)
    assert clean_with_spark(spark, texts) == expected != texts


def test_long_lines_with_scattered_variable_words_match_reference(spark):
    rng = random.Random(0)

    def make_line():
        length = rng.choice([17, 33, 50, 51, 100, 147, 400])
        tokens = words(generate_text(rng.randrange(12), length))
        for position in rng.sample(
            range(2, length), int(length * rng.choice([0.07, 0.2, 0.5]))
        ):
            tokens[position] = generate_text(rng.random(), 1, "de")
        return " ".join(tokens)

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 3))) for _ in range(120)
    ]
    expected = clean_reference(texts)
    assert clean_with_spark(spark, texts) == expected != texts


def test_detects_long_template_despite_variable_words(spark):
    def make_line(name):
        return " ".join(
            name if n % 14 == 9 else w
            for n, w in enumerate(words(generate_text(0, 100)))
        )

    texts = [f"{name}\n{make_line(name)}" for name in ("ann", "bob", "cyd")]
    assert clean_with_spark(spark, texts) == [texts[0], "bob", "cyd"]


def test_variable_fields_are_generalised(spark):
    names = ["ann", "bob", "cyd", "dov", "eli"]
    bodies = [generate_text(n, 30) for n in range(5)]
    texts = [
        f"Posted by {name} in the {name}ish section today\r\n{body}\nPage {n} of 9"
        for n, (name, body) in enumerate(zip(names, bodies, strict=True))
    ]
    same_prefix = "Posted by hand, a letter takes much longer"
    assert clean_with_spark(spark, [*texts, same_prefix]) == [
        texts[0],
        *bodies[1:],
        same_prefix,
    ]
    assert clean_with_spark(spark, texts, keep_first=False) == bodies


@pytest.mark.parametrize("n_unrelated", [0, 1500])
def test_drops_short_footer_regardless_of_unrelated_documents(spark, n_unrelated):
    bodies = [generate_text(n, 20) for n in range(4)]
    footer = "All rights reserved.\nPage {} of 9\nAdvertisement"
    texts = [f"{body}\n{footer.format(n)}" for n, body in enumerate(bodies)]
    unrelated = [
        f"{generate_text(n, 20, 'de')} All of\nx{n}" for n in range(n_unrelated)
    ]
    unrelated += [None, generate_text(9)] * n_unrelated
    assert clean_with_spark(spark, [*texts, *unrelated]) == [
        texts[0],
        *bodies[1:],
        *unrelated,
    ]


def test_keeps_short_lines_that_match_by_chance(spark):
    rng = random.Random(0)
    answers = (" ".join(rng.choices(["yes", "no"], k=2)) for _ in range(40))
    texts = [
        f"{generate_text(n, 3)}{' yes no' * (n + 1)}\n{answer}"
        for n, answer in enumerate(answers)
    ]
    assert clean_with_spark(spark, texts) == texts


def test_deduplicates_long_passage_in_two_documents_despite_changed_word(spark):
    texts = [
        f"{word}\n{generate_text(0, 60)} {word} {generate_text(1, 9)}"
        for word in ("first", "second")
    ]
    assert clean_with_spark(spark, texts) == [texts[0], "second"]
    assert (
        clean_with_spark(spark, texts, templates=TemplateConfig(passage_tokens=None))
        == texts
    )


def test_ignores_duplicate_documents_and_repeats_within_document(spark):
    texts = [f"{generate_text(0)}\n{generate_text(1)}"] * 5 + [
        "one and the same line\n" * 5
    ]
    assert clean_with_spark(spark, texts) == texts


def test_handles_edge_case_rows(spark):
    notice = "All rights are hereby reserved"
    extra_rows = [
        (None, f"a\n{notice}"),
        (60, f"b\n{notice}"),
        *[(61, notice)] * 2,
        (61, "c\nd"),
    ]
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *[(*row, None, None, None) for row in extra_rows]]
    )
    cleaned_df = drop_recurring_lines(
        with_conflicting_columns(docs_df, "dropped", "n_lines", "line", "tokens")
    )
    expected = [
        *EDGE_CASE_ROWS,
        (None, "a"),
        extra_rows[1],
        (61, ""),
        (61, ""),
        extra_rows[-1],
    ]
    columns = ["doc_id", "text", "dropped", "row_key"]
    assert_same_rows(
        cleaned_df.select(columns), [(*row[:2], "mine", "mine") for row in expected]
    )
