"""Line-first quality rules, in built-in functions only and without a shuffle.

Every line is judged by punctuation, navigation and boilerplate rules. Failing lines are removed, and a document
is rejected if that costs it too much of its text, or if it was too short or too repetitive to begin with.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrefine.functions.columns import pushdown_barrier, let, alias_columns
from salesrefine.llm.documents import pack_row, unpack_row_with_text, sanitized_text
from salesrefine.llm.words import WORD_PATTERN

RULE_NAMES = ("navigation", "boilerplate", "punctuation")
REPEAT_WINDOW = 3

SYMBOL = "[#*$%&|<>]"
# A sentence mark, perhaps inside quotes or brackets, that ends a word; some scripts put no space after theirs.
SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
# Runs of marks that prose has no use for.
REPEATED_PUNCTUATION = "[#*$%&|<>!?=~^_]{2,}"
# What stands between the entries of a menu or of a trail of links.
MENU_SEPARATOR = r"[|»›>·•](?<!\S.)(?!\S)"
# Lines that consist of one of these are links or buttons.
MENU_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "print",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
# Short lines that contain one of these are notices of the site, not its content.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """The thresholds and phrases of the rules. Phrases are literal and ignore case."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3
    max_mark_runs_per_word: float = 0.2
    max_separators_per_word: float = 0.2
    max_notice_words: int = 30
    menu_labels: Sequence[str] = MENU_LABELS
    notices: Sequence[str] = BOILERPLATE_PHRASES


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _build_phrase_regex(phrases: Sequence[str]) -> str:
    return "(?iu:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)") + ")"


def _filter_to_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key occurs more than once. Sorting the items must bring equal keys together."""

    def with_equal_neighbour(ordered: Column) -> Column:
        def has_twin(item: Column, at: Column) -> Column:
            return (key(item) == key(F.get(ordered, at - 1))) | (
                key(item) == key(F.get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return let(F.sort_array(items), with_equal_neighbour)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text has more than once.

    Windows are sorted as longs, a hash above a position. Only those that share a hash are compared as text.
    """

    def window(at: Column) -> list[Column]:
        return [words[at + step] for step in range(REPEAT_WINDOW)]

    def spelled_out(packed: Column) -> Column:
        at = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(F.concat_ws(" ", *window(at)).alias("window"), at.alias("at"))

    firsts = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    hashed = F.transform(
        firsts, lambda _, at: F.shiftleft(F.xxhash64(*window(at)), 32).bitwiseOR(at)
    )
    suspects = F.transform(
        _filter_to_duplicate_keys(hashed, lambda packed: F.shiftright(packed, 32)),
        spelled_out,
    )
    repeats = _filter_to_duplicate_keys(suspects, lambda suspect: suspect["window"])[
        "at"
    ]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(repeats, lambda at: F.sequence(at, at + REPEAT_WINDOW - 1))
            )
        )
    )


def _first_failed_rule(line: Column, n_words: Column, rules: QualityRules) -> Column:
    """The first rule that a line fails, or null. A blank line fails none."""
    is_menu = (
        _count_matches(line, MENU_SEPARATOR) > rules.max_separators_per_word * n_words
    )
    is_short = n_words <= rules.max_notice_words
    is_label = is_short & line.rlike(
        rf"^\P{{L}}*+{_build_phrase_regex(rules.menu_labels)}\P{{L}}*+$"
    )
    is_notice = is_short & line.rlike(_build_phrase_regex(rules.notices))
    is_noisy = (
        _count_matches(line, REPEATED_PUNCTUATION)
        > rules.max_mark_runs_per_word * n_words
    )
    return (
        F.when(n_words == 0, F.lit(None))
        .when(is_menu | is_label, "navigation")
        .when(is_notice, "boilerplate")
        .when(~line.rlike(SENTENCE_END) | is_noisy, "punctuation")
    )


def evaluate_lines(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """The lines of a text as structs of ``line``, ``n_words`` and the rule that it ``failed``, if any."""

    def judge(line: Column) -> Column:
        def with_verdict(n_words: Column) -> Column:
            return F.struct(
                *alias_columns(
                    {
                        "line": line,
                        "n_words": n_words,
                        "failed": _first_failed_rule(line, n_words, rules),
                    }
                )
            )

        return let(_count_matches(line, WORD_PATTERN), with_verdict)

    return F.transform(F.split(text, "\n"), judge)


def _compute_word_metrics(words: Column) -> Column:
    measures = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in measures.items())
    )


def _compute_line_metrics(lines: Column) -> Column:
    def failing(rule: str) -> Column:
        return (
            F.size(F.filter(lines, lambda line: line["failed"] == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    worded = F.filter(lines, lambda line: line["n_words"] > 0)["line"]
    return F.struct(
        (F.size(worded) - F.size(F.array_distinct(worded)))
        .cast("long")
        .alias("n_dup_lines"),
        *map(failing, RULE_NAMES),
        F.concat_ws(
            "\n", F.filter(lines, lambda line: line["failed"].isNull())["line"]
        ).alias("clean_text"),
    )


def _evaluate_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    text = F.col("text")
    measured = (
        docs.select(pack_row(), sanitized_text())
        .withColumn(
            "words",
            pushdown_barrier(
                let(
                    F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
                    _compute_word_metrics,
                )
            ),
        )
        .withColumn(
            "lines",
            pushdown_barrier(let(evaluate_lines(text, rules), _compute_line_metrics)),
        )
    )
    n_words = F.col("words.n_words")
    n_repeats = F.col("words.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeats > rules.max_repeat_percent * n_words
    )
    lost_share = (F.length(text) - F.length("lines.clean_text")) / F.greatest(
        F.length(text), F.lit(1)
    )
    verdict = {
        "n_symbols": _count_matches(text, SYMBOL).cast("long"),
        "lost_share": lost_share,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
    }
    return measured.select("row", "words.*", "lines.*", *alias_columns(verdict))


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The measures and the verdict of every row, by ``doc_id``.

    Measured on the text as it came are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; ``base_failed`` marks too few words or too many repeated ones, so null and empty
    texts fail. ``clean_text`` lacks the failing lines, which ``n_<rule>_lines`` count and which held
    ``lost_share`` of the characters. ``kept`` is the verdict.
    """
    judged = _evaluate_quality_rules(docs.select("doc_id", "text"), rules)
    return judged.select("row.doc_id", *judged.columns[1:])


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows that ``judge_documents`` keeps, repeated ones too, with their failing lines removed."""
    return unpack_row_with_text(
        _evaluate_quality_rules(docs, rules).filter("kept"), F.col("clean_text")
    )
