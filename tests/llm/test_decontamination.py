"""Tests for benchmark decontamination. All questions are synthetic."""

import pytest

from salesrefine.llm import decontamination
from salesrefine.llm.decontamination import (
    ContaminationRules,
    drop_contaminated,
    detect_contamination,
)
from salesrefine.llm.queries import benchmark_leaks
from tests.llm.support import collect_by_id, documents, prose
from tests.support import values

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the old mill and {1} walks {3} {4} to the river bank. "
    "How many more {4} does {5} walk than {6} before they both turn around and go home?"
)
BENCHMARK_ITEMS = [
    QUESTION_TEMPLATE.format("Alice", "Bob", 12, 7, "miles", "Alice", "Bob"),
    "Which gas makes fizzy drinks bubble?",
    "2 3 5 7 11 13 17 19 23 29 31 37 41 43 47",
    "Yes or no",
    "Tom has 5 kg and Ann has 3 kg, how many kg does he need?",
    "",
    None,
]
# Test case name -> (passage, ID of the leaked benchmark item or None).
PASSAGES = {
    "verbatim": (BENCHMARK_ITEMS[0], 0),
    "other case and spacing": (BENCHMARK_ITEMS[0].upper().replace(" ", " \n- "), 0),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Mei Lin", "Omar", "1,500.5", "nine", "km", "Mei Lin", "Omar"
        ),
        0,
    ),
    "one word changed": (
        QUESTION_TEMPLATE.format("Ann", "Raj", 3, 4, "yards", "Ann", "Raj").replace(
            "river", "lake"
        ),
        0,
    ),
    "after a heading": (
        f"Exercise\n{QUESTION_TEMPLATE.format('Ann', 'Raj', 3, 4, 'km', 'Ann', 'Raj')} Answer: 1",
        0,
    ),
    "mostly slots": ("Eva has 9 lbs and Li has 2 lbs, how many lbs does she need?", 4),
    "one inconsistent name": (
        QUESTION_TEMPLATE.format("Ann", "Raj", 3, 4, "yards", "Ann", "Lou"),
        None,
    ),
    "second half": (BENCHMARK_ITEMS[0].partition(". ")[2], 0),
    "inconsistent names": (
        QUESTION_TEMPLATE.format("Ann", "Raj", 3, 4, "yards", "Kim", "Lou"),
        None,
    ),
    "one name for two people": (
        QUESTION_TEMPLATE.format("Ann", "Ann", 3, 3, "yards", "Ann", "Ann"),
        None,
    ),
    "a common phrase": (
        "and so before they both turn around and go home they rest",
        None,
    ),
    "short item": ("so which gas makes fizzy drinks bubble", 1),
    "part of a short item": ("which gas makes fizzy drinks", None),
    "only numbers": (BENCHMARK_ITEMS[2], 2),
    "other numbers": (" ".join(map(str, range(100, 130))), None),
    "too short to tell": (BENCHMARK_ITEMS[3], None),
}


def benchmark(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


@pytest.mark.parametrize("filter_cells", [1, 1 << 22])
def test_detects_contamination_regardless_of_filter_saturation(
    shuffling_spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    texts = [
        f"{prose(i)} {passage} {prose(-i)}"
        for i, (passage, _) in enumerate(PASSAGES.values(), 1)
    ]
    rows_by_id = collect_by_id(
        detect_contamination(
            documents(shuffling_spark, texts),
            benchmark(shuffling_spark, BENCHMARK_ITEMS),
        )
    )
    rows_by_case = {name: rows_by_id[i] for i, name in enumerate(PASSAGES)}
    expected = {
        name: (item_id is not None, [item_id] * (item_id is not None))
        for name, (_, item_id) in PASSAGES.items()
    }
    assert {
        name: (row.contaminated, row.item_ids) for name, row in rows_by_case.items()
    } == expected
    assert (
        rows_by_case["verbatim"].n_leaked_words,
        rows_by_case["verbatim"].n_changed_slots,
    ) == (len(BENCHMARK_ITEMS[0].split()), 0)
    assert rows_by_case["other values"].n_changed_slots == 5


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, corpus, corpus_texts
):
    items = [
        text.lower()
        for text in values(spark.read.parquet(f"{corpus}/benchmark.parquet"), "text")
    ]
    expected = {
        doc_id: any(item in (text or "").lower() for item in items)
        for doc_id, text in corpus_texts.items()
    }
    assert any(expected.values())
    assert (
        dict(values(benchmark_leaks(spark, corpus), "doc_id", "contaminated"))
        == expected
    )


def test_items_sharing_a_template_do_not_multiply_or_mask_matches(spark):
    variants = [
        QUESTION_TEMPLATE.format("Alice", "Bob", miles, 7, "miles", "Alice", "Bob")
        for miles in range(10, 300)
    ]
    four_name_text = PASSAGES["inconsistent names"][0]
    rows_by_id = collect_by_id(
        detect_contamination(
            documents(spark, [variants[-1], four_name_text]),
            benchmark(spark, [*variants, four_name_text]),
        )
    )
    assert (
        rows_by_id[0].item_ids == [0, len(variants) - 1]
        and len(variants) in rows_by_id[1].item_ids
    )


@pytest.mark.parametrize("order", [1, -1])
def test_items_with_different_slot_constraints_do_not_mask_each_other(spark, order):
    items = [
        BENCHMARK_ITEMS[0],
        QUESTION_TEMPLATE.format("Alice", "Bob", 12, 12, "miles", "Carol", "Dave"),
    ][::order]
    two_name_text = QUESTION_TEMPLATE.format("Ann", "Raj", 3, 4, "km", "Ann", "Raj")
    four_name_text = QUESTION_TEMPLATE.format("Ann", "Raj", 3, 3, "km", "Kim", "Lou")
    result_df = detect_contamination(
        documents(spark, [two_name_text, four_name_text, prose(0)]),
        benchmark(spark, items),
    )
    n_words = len(BENCHMARK_ITEMS[0].split())
    assert values(result_df, "doc_id", "n_leaked_words") == [
        (0, n_words),
        (1, n_words),
        (2, 0),
    ]


def test_items_differing_only_in_values_still_require_consistent_slots(spark):
    variants = [
        QUESTION_TEMPLATE.format("Alice", name, 12, 7, "miles", "Alice", name)
        for name in ("Bob", "Eve", "Max")
    ]
    docs_df = documents(
        spark, [PASSAGES[name][0] for name in ("other values", "inconsistent names")]
    )
    assert values(
        detect_contamination(docs_df, benchmark(spark, variants)),
        "doc_id",
        "contaminated",
    ) == [(0, True), (1, False)]


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(spark):
    clean_rows = [(1, prose(0)), (1, prose(0)), (None, None), (None, prose(1))]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (1, BENCHMARK_ITEMS[0]),
            (None, BENCHMARK_ITEMS[0]),
            (None, BENCHMARK_ITEMS[0]),
        ],
    )
    null_id_items_df = benchmark(spark, BENCHMARK_ITEMS * 2).selectExpr(
        "bigint(NULL) AS item_id", "text"
    )
    assert values(
        drop_contaminated(docs_df, null_id_items_df), "doc_id", "text"
    ) == sorted(clean_rows, key=str)
    assert drop_contaminated(docs_df, null_id_items_df.limit(0)).count() == 7


def test_rejects_window_larger_than_min_words():
    with pytest.raises(ValueError, match="window"):
        ContaminationRules(window=20, min_words=13)
