import re
from collections import Counter, defaultdict

import pytest

from stillwatch.llm import plans
from stillwatch.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    check_quality,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)

FOOTER = "Copyright 2020 by the owners of this made-up site"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def normal(line):
    return re.sub(r"[\x20\x09-\x0D0-9]+", " ", line.lower()).strip(" ")


def find_first_near_duplicates(docs, recurring_lines):
    """Map each (host, line) shared by near-duplicates to the first such text, which retains it."""
    flags_by_line = defaultdict(dict)
    for doc in sorted(docs, key=lambda doc: doc["doc_id"] or 0):
        text, host = doc["text"] or "", doc["source"] or ""
        shared_lines = [
            line for line in text.split("\n") if normal(line) in recurring_lines[host]
        ]
        is_near_duplicate = 2 * len(split_words(" ".join(shared_lines))) >= len(
            split_words(text)
        )
        for line in shared_lines:
            flags_by_line[host, normal(line)][text] = is_near_duplicate
    return {
        key: next(filter(flags.get, flags))
        for key, flags in flags_by_line.items()
        if 2 * sum(flags.values()) > len(flags)
    }


def compute_expected_rows(docs, rules=QualityRules()):
    texts_by_host = defaultdict(set)
    for doc in docs:
        texts_by_host[doc["source"] or ""].add(doc["text"] or "")
    line_counts = {
        host: Counter(
            line for text in texts for line in set(map(normal, text.split("\n"))) - {""}
        )
        for host, texts in texts_by_host.items()
    }
    recurring_lines = {}
    for host, texts in texts_by_host.items():
        share_threshold = min(
            rules.line_share * len(texts), rules.enough_line_documents
        )
        threshold = max(rules.line_documents, share_threshold)
        recurring_lines[host] = {
            line for line, count in line_counts[host].items() if count >= threshold
        }
    canonical_texts = find_first_near_duplicates(docs, recurring_lines)
    for doc in docs:
        text, host = doc["text"] or "", doc["source"] or ""
        words, lines = split_words(text), text.split("\n")
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
        nonblank_lines = [line for line in lines if split_words(line)]
        shared_lines = [line for line in lines if normal(line) in recurring_lines[host]]
        removed_lines = [
            line
            for line in shared_lines
            if canonical_texts.get((host, normal(line))) != text
        ]
        n_remaining = len(words) - len(split_words(" ".join(removed_lines)))
        failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
        yield {
            "doc_id": doc["doc_id"],
            "n_words": len(words),
            "word_chars": len("".join(words)),
            "n_symbols": sum(char in "#*$%&|<>" for char in text),
            "n_dup_lines": len(nonblank_lines) - len(set(nonblank_lines)),
            "n_repeat_words": len(repeated_positions),
            "base_failed": failed,
            "kept": not failed
            and n_remaining >= max(10, rules.min_kept_share * len(words)),
            "n_removed_lines": len(removed_lines),
            "n_removed_words": len(words) - n_remaining,
        }


def verdicts(docs, *rules):
    return (
        check_quality(docs, *rules)
        .select("document.doc_id", "*")
        .drop("document", "clean_text")
    )


def test_corpus_matches_brute_force_without_python_udfs(spark, corpus):
    result = plans.quality_verdicts(spark, corpus)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    assert_same_rows(
        result, list(compute_expected_rows(read_table_rows(corpus, "documents")))
    )


def test_edge_case_rows_match_brute_force(spark, either_join):
    long_text = generate_text(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "a b c d e f a b c d e f # <|> x\nx\nx\n \n ",
        "a b c d e " + generate_text(2, 40) + " a b c d e",
        "a b c d e " + generate_text(2, 39) + " a b c d e",
        long_text + " " + long_text[:5000],
        *(f"{generate_text(n, 30)}\n{FOOTER}" for n in range(10, 15)),
    ]
    rows = [*enumerate(texts), (None, generate_text(3, 20)), (4, texts[4])]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(verdicts(docs), list(compute_expected_rows(collect_rows(docs))))


def test_removes_boilerplate_only_on_host_where_it_recurs(spark):
    variants = [
        FOOTER,
        FOOTER.upper(),
        FOOTER.replace("2020", "1999"),
        f"  {FOOTER}\r",
        FOOTER,
    ]
    rows = [
        (n, f"{generate_text(n, 24)}\n{line}", "en", "big", 0)
        for n, line in enumerate(variants)
    ]
    rows += [(5, f"{FOOTER}\nonly three words", "en", "big", 0)]
    rows += [(6, f"{generate_text(6, 24)}\n{FOOTER}", "en", "small", 0)]
    docs = with_conflicting_columns(documents(spark, rows))
    cleaned = apply_quality_rules(docs)
    assert cleaned.dtypes == docs.dtypes
    expected = {
        n: (generate_text(n, 24), len(generate_text(n, 24))) for n in range(5)
    } | {6: (rows[6][1], 0)}
    assert {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in collect_rows(cleaned)
    } == expected


def test_exact_duplicates_and_rare_lines_are_not_boilerplate(spark):
    rows = [generate_text(0, 30)] * 50 + [
        generate_text(n, 30) + f"\n{FOOTER}" * (n < 7) for n in range(1, 20)
    ]
    actual = collect_rows(
        verdicts(documents(spark, rows), QualityRules(line_share=0.5))
    )
    assert len(actual) == 69 and all(
        row["kept"] and not row["n_removed_lines"] for row in actual
    )


def run_text_cleaning(spark, texts):
    cleaned = apply_quality_rules(documents(spark, texts))
    return {row["doc_id"]: row["text"] for row in collect_rows(cleaned)}


def test_removes_line_at_absolute_threshold_regardless_of_host_size(spark, either_join):
    articles = [
        generate_text(n, 24) + "\nA saying that nine texts share" * (n > 2990)
        for n in range(3000)
    ]
    texts = [article + f"\n{FOOTER}" * (n < 9) for n, article in enumerate(articles)]
    assert run_text_cleaning(spark, [*texts, f"{FOOTER}\nonly three words"]) == dict(
        enumerate(articles)
    )


# Near-duplicates of a two-line text form two groups, depending on which line is unchanged.
@pytest.mark.parametrize(
    ("copies", "words", "firsts"), [(15, 120, [0]), (600, 120, [0]), (600, 24, [0, 1])]
)
def test_removes_only_footer_from_first_near_duplicate(spark, copies, words, firsts):
    def make_near_duplicate(n):
        lines = generate_text(-9999, words).split("\n")
        lines[n % len(lines)] = generate_text(5000 + n, 12)
        return "\n".join(lines)

    articles = [
        *map(make_near_duplicate, range(copies)),
        *(generate_text(n, 24) for n in range(2000)),
    ]
    actual = run_text_cleaning(spark, [f"{article}\n{FOOTER}" for article in articles])
    intact_ids = [n for n, article in enumerate(articles) if actual.get(n) == article]
    assert intact_ids == [*firsts, *range(copies, len(articles))]


def test_empty_table(spark):
    assert collect_rows(apply_quality_rules(documents(spark, []))) == []


def test_line_share_must_be_positive(spark):
    with pytest.raises(ValueError, match="share"):
        check_quality(documents(spark, []), QualityRules(line_share=0))
