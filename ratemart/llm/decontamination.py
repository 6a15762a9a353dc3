"""Detect benchmark contamination in documents, even when numbers, names and units have been substituted.

Texts are normalized to templates in which those words become typed placeholders (slots). Sliding windows (n-grams)
of the templates are joined by hash, and hits on the same diagonal form an alignment. An alignment is accepted only
if its slots are substituted consistently: "Ann gave Bo 3 figs. How many has Bo?" matches "Cy gave Di 8 figs. How
many has Di?", but not "... How many has Cy?". Uses only built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.llm.corpus import (
    join_document_results,
    document_key,
    join_aggregate,
    let,
    unique_column_name,
)
from ratemart.llm.templates import NAME, PLACEHOLDERS, canonicalise
from ratemart.session import materialize

_VIEWS = ("words", "template")


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_coverage: float = 0.8,
    min_consistency: float = 0.9,
    min_fixed_words: int = 4,
    broadcast_windows: int = 2_000_000,
) -> DataFrame:
    """Match documents against `benchmark` (`item_id`, `text`), returning one row per matching `doc` and `item_id`.

    `matched_words` counts the item's words covered by shared n-grams of length `window`, and `coverage` is their
    fraction of the item. A match must reach `min_words` or `min_coverage`. `changed_slots` counts the matched slots
    whose values differ. Comparison ignores case and punctuation. Windows are also matched verbatim, because casing
    affects which words are detected as names. An alignment is rejected if less than `min_consistency` of its slots
    fit a one-to-one mapping of names and a single replacement for each number and unit; verbatim matches still count.

    Items shorter than the window must match in full. Items with fewer than `min_fixed_words` words, including null
    and empty ones, are too generic and never match. The same minimum applies to an alignment's non-placeholder words
    across all of its windows. Duplicate rows count once, and null ids are treated like any other id.

    If the benchmark has at most `broadcast_windows` windows, their hashes are broadcast and only hits are
    shuffled. Otherwise the same join shuffles all windows.
    """
    items = benchmark.select(
        F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item"), "text"
    )
    items = items.distinct().select("item", canonicalise(F.col("text")).alias("form"))
    items = materialize(items.withColumn("item_words", F.size("form.words")))
    views = _item_views(items, window, min_fixed_words)

    widths = views.agg(F.collect_set("width")).first()[0] or [window]
    item_windows = materialize(_item_windows(views, widths))
    # Placeholder-only windows would match every numeric table, so they are only used to extend existing alignments.
    is_seed = F.size("fixed") >= min(1, min_fixed_words)
    seeds = item_windows.filter(is_seed)
    slot_windows = item_windows.filter(~is_seed).groupBy("item", "view")
    slot_windows = slot_windows.agg(
        F.collect_list(F.struct("item_position", "tokens")).alias("slot_windows")
    )
    seed_hashes = seeds.select("hash")
    seed_hashes = (
        F.broadcast(seed_hashes) if seeds.count() <= broadcast_windows else seed_hashes
    )

    hits = _document_windows(docs, widths).join(seed_hashes, "hash", "left_semi")
    alignments = _align(hits.join(seeds, ["view", "hash"])).filter(
        F.col("fixed_words") >= min_fixed_words
    )
    alignments = join_aggregate(
        materialize(alignments), materialize(slot_windows), ["item", "view"], "left"
    )
    consistent = _check_slots(alignments, docs, items).filter(
        F.col("consistency") >= min_consistency
    )
    return (
        consistent.select("doc", "item", "item_words", F.inline("positions"))
        .groupBy("doc", "item", "item_words", "item_position")
        .agg(F.bool_and("changed").alias("changed"))
        .groupBy("doc", "item", "item_words")
        .agg(
            F.count("*").alias("matched_words"),
            F.count_if("changed").alias("changed_slots"),
        )
        .withColumn("coverage", F.col("matched_words") / F.col("item_words"))
        .filter(
            (F.col("matched_words") >= min_words) | (F.col("coverage") >= min_coverage)
        )
        .select("doc", "item.item_id", "matched_words", "coverage", "changed_slots")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Add a `contaminated` flag and a `matches` array of each document's `benchmark_matches`, sorted by item.

    All rows are kept, including duplicates and null ids. Null and empty texts are never flagged, and an empty
    benchmark flags nothing. Both output columns are overwritten if they exist; other columns pass through.
    """
    matches = benchmark_matches(docs, benchmark, **options)
    match = F.struct(*(column for column in matches.columns if column != "doc"))
    matches_by_doc = matches.groupBy("doc").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    temp_col = unique_column_name(docs.columns, "found")
    flags = {
        "contaminated": F.col(temp_col).isNotNull(),
        "matches": F.coalesce(F.col(temp_col)["matches"], F.array()),
    }
    return (
        join_document_results(docs, matches_by_doc, temp_col)
        .withColumns(flags)
        .drop(temp_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, leaving the columns unchanged."""
    key_col = unique_column_name(docs.columns, "found")
    contaminated_keys = benchmark_matches(docs, benchmark, **options).select(
        F.col("doc").alias(key_col)
    )
    return docs.join(contaminated_keys, document_key() == F.col(key_col), "left_anti")


def _document_windows(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the `hash` and `doc_position` of every document window in each `view` (words and template)."""

    def hash_views(form: Column) -> Column:
        hashed = [
            (view, _window_hashes(form[view], width))
            for view in _VIEWS
            for width in widths
        ]
        return F.array(
            *(
                F.struct(F.lit(view).alias("view"), hashes.alias("hashes"))
                for view, hashes in hashed
            )
        )

    return (
        docs.select(document_key(), "text")
        .select("doc", F.inline(let(canonicalise(F.col("text")), hash_views)))
        .select("doc", "view", F.posexplode("hashes").alias("doc_position", "hash"))
    )


def _item_views(items: DataFrame, window: int, min_fixed_words: int) -> DataFrame:
    """Return `tokens` and window `width` per item and `view`, skipping views with too few non-placeholder words."""
    views = (
        F.struct(F.lit(view).alias("view"), F.col("form")[view].alias("tokens"))
        for view in _VIEWS
    )
    return (
        items.select("item", F.inline(F.array(*views)))
        .filter(_count_fixed_words(F.col("tokens")) >= min_fixed_words)
        .withColumn("width", F.least(F.size("tokens"), F.lit(window)))
    )


def _item_windows(views: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the `hash`, `tokens` and `fixed` word positions of every item window, hashed like document windows."""
    hashes = F.coalesce(
        *(
            F.when(F.col("width") == width, _window_hashes(F.col("tokens"), width))
            for width in widths
        )
    )
    window_tokens = F.slice("tokens", F.col("item_position") + 1, F.col("width"))
    fixed_positions = F.transform(
        "tokens",
        lambda token, i: F.when(~token.isin(*PLACEHOLDERS), F.col("item_position") + i),
    )
    return (
        views.select("*", F.posexplode(hashes).alias("item_position", "hash"))
        .withColumn("tokens", window_tokens)
        .filter(F.size("tokens") == F.col("width"))
        .withColumn("fixed", F.array_compact(fixed_positions))
        .distinct()
    )


def _count_fixed_words(tokens: Column) -> Column:
    return F.size(F.filter(tokens, lambda token: ~token.isin(*PLACEHOLDERS)))


def _window_hashes(tokens: Column, width: int) -> Column:
    """Hash the `width` tokens starting at each position by recursively combining the hashes of the window's halves."""
    if width == 1:
        return tokens
    overlap_marker = [F.lit(True)] if width % 2 else []

    def combine_halves(halves: Column) -> Column:
        second_halves = F.slice(halves, width // 2 + 1, F.size(halves))
        return F.zip_with(
            halves,
            second_halves,
            lambda first, second: F.xxhash64(first, second, *overlap_marker),
        )

    return let(_window_hashes(tokens, (width + 1) // 2), combine_halves)


def _align(hits: DataFrame) -> DataFrame:
    """Group hits by view and diagonal into alignments, with their `covered` item positions and `fixed_words` count."""
    shift = (F.col("doc_position") - F.col("item_position")).alias("shift")
    windows = F.transform(
        F.collect_set("item_position"),
        lambda start: F.sequence(start, start + F.col("width") - 1),
    )
    diagonals = hits.groupBy("doc", "item", "width", "view", shift)
    return diagonals.agg(
        F.array_distinct(F.flatten(windows)).alias("covered"),
        F.size(F.array_distinct(F.flatten(F.collect_set("fixed")))).alias(
            "fixed_words"
        ),
    )


def _extend_alignment(form: Column, alignment: Column) -> Column:
    """Extend `covered` with the item's `slot_windows` that match the document on the alignment's diagonal."""

    def get_matched_positions(window: Column) -> Column:
        start = window["item_position"]
        width = F.size(window["tokens"])
        doc_start = start + alignment["shift"]
        is_match = F.when(
            doc_start >= 0,
            F.slice(form["template"], doc_start + 1, width) == window["tokens"],
        )
        return F.when(is_match, F.sequence(start, start + width - 1))

    matched = F.flatten(
        F.array_compact(F.transform(alignment["slot_windows"], get_matched_positions))
    )
    return alignment.withField(
        "covered", F.array_union(alignment["covered"], F.coalesce(matched, F.array()))
    )


def _check_slots(alignments: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each alignment's `consistency` and word `positions`, marking substituted slot starts as `changed`."""
    alignment_struct = F.struct("item", "view", "shift", "covered", "slot_windows")
    alignments_by_doc = alignments.groupBy("doc").agg(
        F.collect_list(alignment_struct).alias("alignments")
    )
    candidate_docs = (
        docs.select(document_key(), "text")
        .join(alignments_by_doc, "doc")
        .dropDuplicates(["doc"])
    )

    def extract_fillers(form: Column) -> Column:
        def with_fillers(alignment: Column) -> Column:
            fillers = F.transform(
                alignment["covered"],
                lambda pos: _token_text(
                    form, alignment["view"], pos + alignment["shift"]
                ),
            )
            return alignment.withField("fillers", fillers)

        return F.transform(
            F.transform(
                "alignments", lambda alignment: _extend_alignment(form, alignment)
            ),
            with_fillers,
        )

    item, view = F.col("form"), F.col("view")

    def build_binding(pos: Column, filler: Column) -> Column:
        kind = F.when(view == "template", item["template"][pos])
        return F.struct(
            kind.alias("kind"),
            _token_text(item, view, pos).alias("original"),
            filler.alias("filler"),
        )

    def flag_changes(pos: Column, filler: Column) -> Column:
        is_changed = _token_text(item, view, pos) != filler
        return F.transform(
            _word_positions(item, view, pos),
            lambda word_pos, i: F.struct(
                word_pos.alias("item_position"),
                ((i == 0) & is_changed).alias("changed"),
            ),
        )

    slots = F.filter(
        F.zip_with("covered", "fillers", build_binding),
        lambda binding: binding["kind"].isin(*PLACEHOLDERS),
    )
    return (
        candidate_docs.select(
            "doc", F.inline(let(canonicalise(F.col("text")), extract_fillers))
        )
        .join(items, "item")
        .select(
            "doc",
            "item",
            "item_words",
            F.flatten(F.zip_with("covered", "fillers", flag_changes)).alias(
                "positions"
            ),
            let(slots, _slot_consistency).alias("consistency"),
        )
    )


def _word_positions(form: Column, view: Column, pos: Column) -> Column:
    """Map a token position in `view` to the positions of its source words."""
    return F.when(view == "words", F.array(pos)).otherwise(
        F.sequence(form["bounds"][pos], form["bounds"][pos + 1] - 1)
    )


def _token_text(form: Column, view: Column, pos: Column) -> Column:
    return F.array_join(
        F.transform(
            _word_positions(form, view, pos), lambda word_pos: form["words"][word_pos]
        ),
        " ",
    )


def _slot_consistency(slots: Column) -> Column:
    """Compute the consistency score, `1 - conflicts / slots`.

    A conflict is an original value mapped to an additional filler, or two names mapped to the same filler. Values
    with the same last word don't conflict, so "Dr. Lee" may later appear as "Lee".
    """

    def count_conflicts(keys: Column, values: Column) -> Column:
        pairs = F.zip_with(
            keys,
            values,
            lambda key, value: F.concat_ws(" ", key, F.substring_index(value, " ", -1)),
        )
        return F.size(F.array_distinct(pairs)) - F.size(F.array_distinct(keys))

    names = F.filter(slots, lambda binding: binding["kind"] == NAME)
    conflicts = count_conflicts(slots["original"], slots["filler"]) + count_conflicts(
        names["filler"], names["original"]
    )
    return 1 - conflicts / F.greatest(F.size(slots), F.lit(1))
