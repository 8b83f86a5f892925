"""Tests for detecting benchmark passages by exact match or by partial match meeting the containment threshold."""

from hoodscope.llm.decontamination import drop_contaminated, find_contamination
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, replace_random_words, generate_text


def make_benchmark_df(spark, rows):
    return documents(spark, rows, "windows").withColumnRenamed("doc_id", "item_id")


def test_partial_containment_matches_brute_force(spark):
    item_words = generate_text("item", 30).split()
    texts = [
        f"{generate_text(seed, seed % 3)} {replace_random_words(' '.join(item_words[seed % 7 :]), seed, seed % 9)}"
        for seed in range(60)
    ]

    def find_contaminated_positions(words: list[str]) -> list[int]:
        match_starts = [
            start
            for start in range(len(words) - 11)
            for item_start in range(len(item_words) - 11)
            if sum(
                words[start + offset :][:3] == item_words[item_start + offset :][:3]
                for offset in range(10)
            )
            >= 7
        ]
        return sorted(
            {start + offset for start in match_starts for offset in range(12)}
        )

    contamination_df = find_contamination(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, [(1, " ".join(item_words))]),
        12,
        0.7,
    )
    assert_same_rows(
        contamination_df.select("doc_id", "hit_words"),
        enumerate(find_contaminated_positions(text.split()) for text in texts),
    )


def test_handles_nulls_and_duplicates_in_documents_and_benchmark(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [(7, "Red fox"), (7, "red fox"), (8, "RED FOX"), (None, "owl"), (9, None)],
    )
    rows = [
        (1, "A red-fox!"),
        (1, "A red-fox!"),
        (1, "red"),
        (None, "an owl"),
        (2, None),
        (3, "fox"),
        (3, "fox"),
    ]
    docs_df = documents(spark, rows, "n_words", "hit_words")
    assert_same_rows(
        find_contamination(docs_df, benchmark_df),
        [
            *[(1, 3, [1, 2], [7, 8]), (3, 1, [], [])] * 2,
            (1, 1, [], []),
            (None, 2, [1], []),
            (2, 0, [], []),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [(1, "red"), (2, None), (3, "fox"), (3, "fox")],
    )


def test_empty_benchmark_produces_no_matches(spark):
    assert_same_rows(
        find_contamination(
            documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ),
        [(1, 2, [], [])],
    )
