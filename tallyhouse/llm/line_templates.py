"""Remove boilerplate lines, including those with variable fields, using a fixed-depth template tree.

As in the Drain log parser (He et al., 2017), numbers, addresses and paths are masked up front, and each line
is routed to a leaf by its token count and leading tokens. Drain then processes a leaf's lines sequentially,
which is order-dependent and needs the whole leaf in one partition. This module aggregates token frequencies
instead: tokens that most lines in the leaf share at the same position stay constant, and the rest become
wildcards. Lines with the same result share a template, regardless of row order or partitioning.

Everything runs in Spark SQL. Tokens are exploded only for leaves large enough to contain a recurring
template, and document texts are shuffled at most once, when lines are removed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import SettingsError
from tallyhouse.operators.core.joins import lookup_join
from tallyhouse.sources.workspace import store, materialize_result

WILDCARD = "<*>"

# A token containing any of these characters is a variable field: a number, id, email address, URL or path.
_VARIABLE_FIELD_PATTERN = "[0123456789@/]"

# Maximum number of 64-bit words in the leaf bitmap filter, which caps its broadcast size at about 16 MB.
_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class TemplateTreeSettings:
    """Template tree structure and thresholds for classifying a template as boilerplate.

    Of a line's non-field tokens, a `similarity` fraction and at least `min_constants` must stay constant.
    Lines with fewer than two such tokens are compared unmasked. A template is recurring if it appears in
    two distinct texts. Templates of up to `short_tokens` tokens can match by chance, so they require
    `min_documents` texts. Exact duplicate texts count once and are left to document deduplication.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_constants: int = 4
    min_documents: int = 5
    short_tokens: int = 50

    def __post_init__(self):
        if (
            self.leading_tokens < 0
            or not 0 < self.similarity <= 1
            or self.min_documents < 2
        ):
            raise SettingsError(
                "a template needs a similarity in (0, 1] and at least two documents"
            )

    def quorum(self, tokens: Column) -> Column:
        """Return the minimum number of distinct texts for a template of this length to count as recurring."""
        return F.when(F.size(tokens) > self.short_tokens, 2).otherwise(
            self.min_documents
        )


def find_recurring_templates(
    docs: DataFrame, settings: TemplateTreeSettings = TemplateTreeSettings()
) -> DataFrame:
    """Return each recurring `template` and its `documents` count, to preview what `drop_recurring_lines` removes."""
    return _aggregate_recurring_templates(
        _assign_line_templates(docs, settings), settings
    ).select("template", "documents")


def drop_recurring_lines(
    docs: DataFrame,
    settings: TemplateTreeSettings = TemplateTreeSettings(),
    keep_first: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines that match a recurring template from `text`, keeping every row.

    With `keep_first`, a template's lines are retained in the text with the smallest `doc_id`, so no content
    is lost from the corpus entirely. `count_as` names an output column for the number of dropped lines.
    Blank lines, null texts and all other columns are preserved. A text may end up empty.
    """

    def find_lines_to_drop() -> DataFrame:
        lines_df = _assign_line_templates(docs, settings)
        matches_df = lookup_join(
            lines_df,
            _aggregate_recurring_templates(lines_df, settings).drop("template"),
            ["template_key"],
            "inner",
        )
        if keep_first:
            matches_df = matches_df.filter(F.col("text_key") != F.col("first_text"))
        return matches_df.groupBy("text_key").agg(
            F.collect_set("number").alias("doomed")
        )

    lines_to_drop_df = materialize_result(
        docs.sparkSession, find_lines_to_drop, "doomed-lines"
    )
    keyed_df = docs.select(_text_key().alias("text_key"), F.struct("*").alias("row"))
    joined_df = lookup_join(keyed_df, lines_to_drop_df, ["text_key"], "left")

    has_lines_to_drop = F.col("doomed").isNotNull()
    cleaned = F.transform(
        F.array(F.split("row.text", "\n")),
        lambda lines: _remove_lines(lines, F.col("doomed")),
    )
    row = F.col("row").withField(
        "text", F.when(has_lines_to_drop, cleaned[0]).otherwise(F.col("row.text"))
    )
    if count_as:
        row = row.withField(
            count_as, F.when(has_lines_to_drop, F.size("doomed")).otherwise(0)
        )
    return joined_df.select(row.alias("row")).select("row.*")


def _remove_lines(lines: Column, drop_indices: Column) -> Column:
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop_indices)
    return F.array_join(F.transform(keep_indices, lambda index: lines[index]), "\n")


def _digest(text: Column) -> Column:
    """Return a 128-bit hash, for which collision risk is negligible even across a trillion values."""
    return F.unhex(F.md5(text))


def _text_key() -> Column:
    return _digest(F.coalesce("text", F.lit("")))


def _parse_lines(docs: DataFrame, settings: TemplateTreeSettings) -> DataFrame:
    """Return one row per non-blank line with its `tokens`, line `number` and `leaf` hash.

    Hash collisions only merge the counts of the affected leaves; templates are compared by their full text.
    """
    texts_df = docs.select("doc_id", _text_key().alias("text_key"), "text")
    lines_df = texts_df.select(
        "doc_id",
        "text_key",
        F.posexplode(F.split("text", "\n")).alias("number", "line"),
    )
    normalized = F.replace(
        F.replace("line", F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    words = F.array_remove(F.split(normalized, " "), "")
    masked = F.transform(
        words,
        lambda word: F.when(word.rlike(_VARIABLE_FIELD_PATTERN), WILDCARD).otherwise(
            word
        ),
    )
    should_mask = F.col("line").rlike(_VARIABLE_FIELD_PATTERN) & (
        F.size(F.array_remove(masked, WILDCARD)) >= 2
    )
    # Wrap in explode() so the optimizer does not recompute the tokens for each reference.
    tokens = F.explode(F.array(F.when(should_mask, masked).otherwise(words))).alias(
        "tokens"
    )
    parsed_df = lines_df.select("doc_id", "text_key", "number", tokens).filter(
        F.size("tokens") > 0
    )
    return parsed_df.withColumn(
        "leaf",
        F.xxhash64(F.size("tokens"), F.slice("tokens", 1, settings.leading_tokens)),
    )


def _filter_lines_by_leaf_size(
    docs: DataFrame, settings: TemplateTreeSettings
) -> DataFrame:
    """Keep lines whose leaf meets the minimum line count. The bitmap filter may admit false positives."""
    lines_df = _parse_lines(docs, settings)
    leaves_df = lines_df.groupBy("leaf").agg(
        F.count("*").alias("count"),
        F.min(settings.quorum(F.col("tokens"))).alias("quorum"),
    )
    large_leaves_df = leaves_df.filter(F.col("count") >= F.col("quorum"))
    word_index = F.pmod(F.shiftright("leaf", 6), _FILTER_WORDS)
    bit_index = F.pmod("leaf", 64).cast("int")
    bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    ).alias("bits")
    leaf_filter_df = store(
        large_leaves_df.groupBy(word_index.alias("word")).agg(bitmask), "leaf-filter"
    )
    joined_df = lines_df.withColumn("word", word_index).join(
        F.broadcast(leaf_filter_df), "word"
    )
    return joined_df.filter(F.getbit("bits", bit_index) == 1)


def _assign_line_templates(
    docs: DataFrame, settings: TemplateTreeSettings
) -> DataFrame:
    """Materialize the candidate lines, each with its `template` and template hash."""
    shape = F.array_join("tokens", " ")
    columns = [
        "doc_id",
        "text_key",
        "number",
        "leaf",
        shape.alias("shape"),
        _digest(shape).alias("shape_key"),
    ]
    lines_df = store(
        _filter_lines_by_leaf_size(docs, settings).select(columns), "candidate-lines"
    )
    templates_df = _extract_templates(
        store(lines_df.groupBy("leaf", "shape_key", "shape").count(), "line-shapes"),
        settings,
    )
    matched_df = lookup_join(
        lines_df.drop("leaf", "shape"), templates_df, ["shape_key"], "inner"
    ).drop("shape_key")
    return store(
        matched_df.withColumn("template_key", _digest(F.col("template"))),
        "templated-lines",
    )


def _extract_templates(
    shapes_df: DataFrame, settings: TemplateTreeSettings
) -> DataFrame:
    """Derive a `template` for each distinct line with enough tokens that meet the minimum support."""
    with_quorum_df = shapes_df.withColumn(
        "quorum", settings.quorum(F.split("shape", " "))
    )
    tokens_df = with_quorum_df.select(
        "*", F.posexplode(F.split("shape", " ")).alias("position", "token")
    )
    slot_key = F.xxhash64("leaf", "position", "token").alias("slot")
    occurrences_df = tokens_df.filter(F.col("token") != WILDCARD).select(
        "shape_key", "position", "count", "quorum", slot_key
    )
    support_df = occurrences_df.groupBy("slot").agg(
        F.sum("count").alias("support"), F.min("quorum").alias("quorum")
    )
    frequent_df = support_df.filter(F.col("support") >= F.col("quorum")).drop("quorum")
    by_shape = lookup_join(
        occurrences_df.drop("count", "quorum"), frequent_df, ["slot"], "inner"
    ).groupBy("shape_key")
    ranked_df = by_shape.agg(
        F.sort_array(F.collect_list(F.struct("support", "position")), asc=False).alias(
            "ranked"
        )
    )

    word_count = F.size(F.array_remove(F.split("shape", " "), WILDCARD))
    min_similar = F.ceil(word_count * F.lit(settings.similarity).cast("decimal(9, 8)"))
    num_required = F.least(
        word_count, F.greatest(min_similar, F.lit(settings.min_constants))
    ).cast("int")
    # The constants are the top `num_required` tokens by support, including ties.
    cutoff = F.get(F.col("ranked.support"), num_required - 1)
    eligible_df = (
        shapes_df.join(ranked_df, "shape_key")
        .withColumn("bar", cutoff)
        .filter(F.col("bar").isNotNull())
    )
    constant_positions = F.filter(
        "ranked", lambda entry: entry["support"] >= F.col("bar")
    )["position"]
    return eligible_df.select(
        "shape_key",
        _build_template(F.split("shape", " "), constant_positions).alias("template"),
    )


def _build_template(tokens: Column, constant_positions: Column) -> Column:
    """Join tokens with spaces, replacing those outside `constant_positions` with a wildcard."""
    by_position = F.map_from_arrays(F.sequence(F.lit(0), F.size(tokens) - 1), tokens)
    merged = F.map_zip_with(
        by_position,
        F.map_from_arrays(constant_positions, constant_positions),
        lambda _, token, constant_position: F.when(
            constant_position.isNull(), WILDCARD
        ).otherwise(token),
    )
    return F.array_join(F.sort_array(F.map_entries(merged))["value"], " ")


def _aggregate_recurring_templates(
    lines_df: DataFrame, settings: TemplateTreeSettings
) -> DataFrame:
    """Return templates that appear in enough distinct texts, with the key of the first text by `doc_id`."""
    texts_df = lines_df.groupBy("template_key", "template", "text_key").agg(
        F.min("doc_id").alias("doc_id")
    )
    first_text_key = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))[
        "text_key"
    ].alias("first_text")
    counts_df = texts_df.groupBy("template_key", "template").agg(
        F.count("*").alias("documents"), first_text_key
    )
    return counts_df.filter(
        F.col("documents") >= settings.quorum(F.split("template", " "))
    )
