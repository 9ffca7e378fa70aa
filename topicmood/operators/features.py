"""Term counts, vocabularies and TF-IDF weights, fitted for every topic at once.

*Documents* are DataFrames with one column per block, holding either a cleaned string or an array
of tokens. All other columns identify the row and are passed through.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from topicmood.functions.text import is_stop_word, pieces
from topicmood.kernels import terms as term_kernels
from topicmood.kernels.terms import DOCUMENT_BLOCK, TermRules
from topicmood.operators.grouped import apply_grouped, extend_schema
from topicmood.operators.lookup import LookupTable, bloom_filter_by_id
from topicmood.operators.messages import BLOCKS
from topicmood.operators.ordering import number_rows
from topicmood.operators.parts import PART_COLUMNS, PartitionedGroups
from topicmood.runtime import checkpoint, checkpoint_with_metrics, union_all

# The blocks in each feature set. A word that appears in two blocks of a set yields two features.
FEATURE_SETS = {
    "text": ("text",),
    "text_cat": ("text_cat",),
    "text_con": ("text_con",),
    "both": ("text_cat", "text_con"),
}
# Feature set for models in which each topic has terms in only a subset of the blocks.
ANY_BLOCK = "any_block"
_SET_BLOCKS = {**FEATURE_SETS, ANY_BLOCK: BLOCKS}

VECTOR_SCHEMA = (
    "feature_set string, n_features int, indices array<int>, weights array<double>"
)
IS_DOCUMENT_COUNT = f"block = '{DOCUMENT_BLOCK}'"
# Number of counters in the rare-term sketch. Fewer counters mean more collisions and less pruning.
SKETCH_COUNTERS = 2**26


@dataclass(frozen=True)
class FeatureConfig:
    """Feature extraction settings.

    A vocabulary holds the terms that appear in at least `min_df` documents, excluding stop words,
    capped at the `max_terms` most frequent. Without `use_idf`, a term's weight is its raw count.

    With `sketch`, a first pass prunes most rare terms before any terms are shuffled. This does not
    change the results, and helps when most terms are rare and the shuffle costs more than a second
    scan.
    """

    stop_words: tuple[str, ...] = ()
    sets: tuple[str, ...] = tuple(FEATURE_SETS)
    min_df: int = 5
    max_terms: int = 2**17
    use_idf: bool = True
    sketch: bool = False

    def __post_init__(self) -> None:
        if not self.sets or not set(self.sets) <= set(_SET_BLOCKS):
            raise ValueError(
                f"feature sets must be among {list(FEATURE_SETS)}, not {self.sets}"
            )

    @property
    def set_blocks(self) -> dict[str, tuple[str, ...]]:
        return {name: _SET_BLOCKS[name] for name in self.sets}

    @property
    def rules(self) -> TermRules:
        return TermRules(self.stop_words, self.min_df, self.max_terms, self.use_idf)

    @property
    def blocks(self) -> tuple[str, ...]:
        """The blocks required by at least one of the feature sets."""
        return tuple(
            b for b in BLOCKS if any(b in blocks for blocks in self.set_blocks.values())
        )


def row_columns(documents: DataFrame) -> list[str]:
    """Return the id and metadata columns, excluding block and partition columns."""
    return [name for name in documents.columns if name not in (*BLOCKS, *PART_COLUMNS)]


def tokenize_blocks(documents: DataFrame, blocks: Sequence[str]) -> DataFrame:
    """Return one row per document and `block`, with its tokens in `pieces`, including stop words."""
    passthrough_columns = [
        name for name in row_columns(documents) if name not in blocks
    ]
    sql_type = "array<string>" if _is_tokenised(documents, blocks) else "string"
    stack_args = ", ".join(
        f"'{block}', CAST({block} AS {sql_type})" for block in blocks
    )
    rows = documents.selectExpr(
        *passthrough_columns, f"stack({len(blocks)}, {stack_args}) AS (block, pieces)"
    )
    return (
        rows.withColumn("pieces", pieces(F.col("pieces")))
        if sql_type == "string"
        else rows
    )


def tokens(
    documents: DataFrame, features: FeatureConfig, keep_empty: bool = False
) -> DataFrame:
    """Return one row per occurrence of a `term` in a document's `block`.

    With `keep_empty`, every block gets at least one row: a block that is empty or starts with a
    stop word gets a row with a null term.
    """
    exploded = tokenize_blocks(documents, features.blocks).selectExpr(
        "* EXCEPT (pieces)", "posexplode_outer(pieces) AS (at, term)"
    )
    is_term = _is_term(features)
    if not keep_empty:
        return exploded.filter(is_term).drop("at")
    filtered = exploded.filter(is_term | F.expr("coalesce(at, 0) = 0"))
    return filtered.withColumn("term", F.when(is_term, F.col("term"))).drop("at")


def term_occurrences(documents: DataFrame, features: FeatureConfig) -> DataFrame:
    """Return `tokens` plus `is_last`, which is true once per distinct term in a document's block.

    Each document also gets one marker row in `DOCUMENT_BLOCK`, so any aggregation that counts
    terms also counts documents in the same pass. Requires no shuffle.
    """
    marker = "array('')" if _is_tokenised(documents, features.blocks) else "''"
    marked = documents.withColumn(DOCUMENT_BLOCK, F.expr(marker))
    rows = _sorted_tokens(marked, [*features.blocks, DOCUMENT_BLOCK])
    exploded = rows.selectExpr("*", "posexplode_outer(pieces) AS (at, term)")
    return exploded.filter(_is_term(features)).selectExpr(
        *row_columns(documents),
        "block",
        "term",
        "NOT term <=> get(pieces, at + 1) AS is_last",
    )


def prune_rare_occurrences(
    occurrences: DataFrame, by: Sequence[str], features: FeatureConfig
) -> DataFrame:
    """Drop most `term_occurrences` of terms below `min_df`. A no-op unless `sketch` is enabled."""
    if not features.sketch:
        return occurrences
    hashed = occurrences.withColumn("counter", _sketch_counter_index(by))
    return bloom_filter_by_id(
        hashed, frequent_sketch_counters(occurrences, by, features.min_df), "counter"
    ).drop("counter")


def frequent_sketch_counters(
    occurrences: DataFrame, by: Sequence[str], min_df: int
) -> DataFrame:
    """Build a counting sketch of `term_occurrences` and return each `counter` reaching `min_df`.

    A term's document count is added to the counter it hashes to, so it is never underestimated.
    Only counter indices and totals are shuffled, not topics, terms or per-label counts.
    """
    n_documents = F.expr(f"sum(if({IS_DOCUMENT_COUNT}, {min_df}, 1)) AS n_documents")
    counters = (
        occurrences.filter("is_last")
        .groupBy(_sketch_counter_index(by).alias("counter"))
        .agg(n_documents)
    )
    return counters.filter(F.col("n_documents") >= min_df).select("counter")


def term_frequencies(documents: DataFrame, blocks: Sequence[str]) -> DataFrame:
    """Return the count `tf` per document, `block` and distinct token `term`, without a shuffle."""
    run_ends = "filter(sequence(1, size(pieces)), n -> NOT get(pieces, n - 1) <=> get(pieces, n))"
    rows = _sorted_tokens(documents, blocks).withColumn("ends", F.expr(run_ends))
    runs = rows.selectExpr("*", "posexplode_outer(ends) AS (run, run_end)").filter(
        "run IS NOT NULL"
    )
    return runs.selectExpr(
        *row_columns(documents),
        "block",
        "pieces[run_end - 1] AS term",
        "run_end - coalesce(get(ends, run - 1), 0L) AS tf",
    )


def count_terms(
    occurrences: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate `term_occurrences` by group, block and term into `df`, `total` and `extra_aggs`."""
    counts = [
        F.count_if("is_last").alias("df"),
        F.count("*").alias("total"),
        *extra_aggs,
    ]
    return occurrences.groupBy(*by, "block", "term").agg(*counts)


def count_terms_by_part(
    documents: PartitionedGroups, features: FeatureConfig, n_labels: int = 0
) -> DataFrame:
    """Like `count_terms`, but without exploding tokens into rows or emitting terms below `min_df`.

    An unsplit group is counted in one stage. The parts of a split group shuffle their partial
    counts as arrays, into as many buckets as the group has parts. With `n_labels`, `counts` holds
    the occurrences per document `cell`, which is a (fold, label) pair.
    """
    by = documents.by
    folds = range(1, documents.folds + 1) if documents.folds else [0]
    cell_columns, counts_field = (
        (["cell"], {"counts": "array<bigint>"}) if n_labels else ([], {})
    )
    rows = documents.rows.select(*by, *PART_COLUMNS, *cell_columns, *features.blocks)
    field_types = {"term": "string", "df": "bigint", "total": "bigint", **counts_field}
    fields_ddl = ", ".join(
        f"{name} {sql_type}" for name, sql_type in field_types.items()
    )
    key = [*by, "part_fold"]
    schema = extend_schema(rows, by, f"block string, {fields_ddl}")
    kernel_kwargs = {
        "key": key,
        "blocks": features.blocks,
        "stop_words": features.stop_words,
    }
    count_kernel = partial(term_kernels.count_terms, **kernel_kwargs)

    count_group = partial(
        count_kernel, min_df=features.min_df, n_cells=n_labels * len(folds)
    )
    unsplit_counts = apply_grouped(
        rows.filter("part = 0"), documents.key, count_group, schema, documents.tasks
    )
    if "part" not in documents.key:
        return unsplit_counts
    # Each part of a split group has one fold, so counts are expanded to all folds after the shuffle.
    split_rows = rows.filter("part > 0")
    n_buckets = F.lit(documents.tasks)
    if n_labels:
        split_rows = split_rows.withColumn(
            "cell", F.expr(f"cell - (part_fold - {folds[0]}) * {n_labels}")
        )
    if documents.split_groups:
        split_rows = documents.split_groups.join(
            split_rows, "left", spread_by=PART_COLUMNS
        )
        n_buckets = F.coalesce(F.col("n_parts") * len(folds), n_buckets)
    split_rows = split_rows.withColumn("n_buckets", n_buckets)
    array_fields_ddl = ", ".join(
        f"{name} array<{sql_type}>" for name, sql_type in field_types.items()
    )
    partial_schema = extend_schema(
        rows, key, f"block string, bucket int, {array_fields_ddl}"
    )
    count_part = partial(count_kernel, min_df=1, n_cells=n_labels)
    bucket_kernel = partial(term_kernels.count_by_bucket, key=key, count=count_part)
    partial_counts = apply_grouped(
        split_rows, documents.key, bucket_kernel, partial_schema, documents.tasks
    )
    merge_kernel = partial(
        term_kernels.add_bucket, key=by, min_df=features.min_df, folds=folds
    )
    merged_counts = apply_grouped(
        partial_counts, [*by, "block", "bucket"], merge_kernel, schema, documents.tasks
    )
    return union_all([unsplit_counts, merged_counts])


def select_terms(
    counts: DataFrame, by: Sequence[str], features: FeatureConfig
) -> DataFrame:
    """Filter `count_terms` output to vocabulary terms and document counts, and checkpoint it.

    Each group in the result has a bounded number of rows, so a single task can process it.
    """
    frequent = counts.filter(f"df >= {features.min_df} OR {IS_DOCUMENT_COUNT}")
    frequent, metrics = checkpoint_with_metrics(frequent, n_rows=F.count("*"))
    if metrics["n_rows"] <= features.max_terms:
        return frequent
    key = [*by, "block"]
    oversized = LookupTable(
        frequent.groupBy(key).count().filter(f"count > {features.max_terms}"), key
    )
    if oversized.n_rows == 0:
        return frequent
    with_sizes = oversized.join(frequent, "left", spread_by=["term"])
    ranked = number_rows(
        with_sizes.filter("count IS NOT NULL"), key, [F.desc("total"), "term"], "place"
    )
    selected = [
        with_sizes.filter("count IS NULL"),
        ranked.filter(F.col("place") <= features.max_terms),
    ]
    return checkpoint(union_all(selected).select(frequent.columns))


def with_idf(terms: DataFrame, by: Sequence[str], features: FeatureConfig) -> DataFrame:
    """Add the smoothed inverse document frequency to the output of `select_terms`."""
    if not features.use_idf:
        return terms.withColumn("idf", F.lit(1.0))
    n_documents = F.expr(f"max(if({IS_DOCUMENT_COUNT}, df, NULL))").over(
        Window.partitionBy(*by)
    )
    return terms.withColumn("idf", F.log((n_documents + 1) / (F.col("df") + 1)))


def fit_vocabulary(
    documents: DataFrame | PartitionedGroups,
    features: FeatureConfig,
    by: Sequence[str] = ("topic",),
) -> DataFrame:
    """Fit a vocabulary per group and block, with `df`, `idf` and `term_index` by descending `total`."""
    if isinstance(documents, PartitionedGroups):
        counts = count_terms_by_part(documents, features)
    else:
        occurrences = term_occurrences(documents, features)
        counts = count_terms(prune_rare_occurrences(occurrences, by, features), by)
    return index_terms(select_terms(counts, by, features), by, features)


def index_terms(
    terms: DataFrame, by: Sequence[str], features: FeatureConfig
) -> DataFrame:
    """Build the vocabulary from the output of `select_terms`, adding `term_index` and `idf`."""
    window = Window.partitionBy(*by, "block").orderBy(F.desc("total"), "term")
    term_index = (F.row_number().over(window) - 1).alias("term_index")
    weighted = with_idf(terms, by, features).filter(f"NOT {IS_DOCUMENT_COUNT}")
    return weighted.select(*by, "block", "term", term_index, "df", "total", "idf")


def feature_names(
    vocabulary: DataFrame, features: FeatureConfig, by: Sequence[str]
) -> DataFrame:
    """Map each `feature` index of each `feature_set` to its `block` and `term`."""
    set_vocabularies = [
        vocabulary.filter(F.col("block").isin(*blocks)).withColumns(
            {
                "feature_set": F.lit(name),
                "at": F.array_position(F.lit([*blocks]), F.col("block")),
            }
        )
        for name, blocks in features.set_blocks.items()
    ]
    # Same ordering as `term_index`, but computing that column would cost an extra shuffle and sort.
    window = Window.partitionBy(*by, "feature_set").orderBy(
        "at", F.desc("total"), "term"
    )
    feature = (F.row_number().over(window) - 1).alias("feature")
    return union_all(set_vocabularies).select(
        *by, "feature_set", feature, "block", "term"
    )


def term_weights(
    documents: DataFrame | PartitionedGroups,
    vocabulary: DataFrame,
    features: FeatureConfig,
    by: Sequence[str] = ("topic",),
) -> DataFrame:
    """Return `tf` and `weight` = tf * idf per document, block and vocabulary term it contains.

    For a DataFrame, terms are shuffled if the vocabulary is too large to broadcast. For
    `PartitionedGroups` they never are, because each part receives its group's vocabulary.
    """
    if isinstance(documents, PartitionedGroups):
        passthrough_columns = row_columns(documents.rows)
        fields_ddl = "block string, term string, tf bigint"
        kernel = partial(
            term_kernels.weigh_terms,
            blocks=features.blocks,
            carried=passthrough_columns,
        )
        schema = extend_schema(
            documents.rows, passthrough_columns, f"{fields_ddl}, weight double"
        )
        return documents.apply(
            vocabulary_for_parts(documents, vocabulary), kernel, schema
        )
    join_keys = [*by, "block", "term"]
    frequencies = term_frequencies(documents, features.blocks)
    idf_lookup = LookupTable(vocabulary.select(*join_keys, "idf"), join_keys)
    matched = idf_lookup.join(frequencies, spread_by=row_columns(documents))
    return matched.selectExpr(
        *row_columns(documents), "block", "term", "tf", "tf * idf AS weight"
    )


def vectorize(
    documents: PartitionedGroups, vocabulary: DataFrame, features: FeatureConfig
) -> DataFrame:
    """Return a sparse vector per document and `feature_set`: `n_features`, sorted `indices`, `weights`."""
    schema = extend_schema(
        documents.rows, [*row_columns(documents.rows), *PART_COLUMNS], VECTOR_SCHEMA
    )
    kernel = partial(term_kernels.vectorize, sets=features.set_blocks)
    return documents.apply(vocabulary_for_parts(documents, vocabulary), kernel, schema)


def vocabulary_for_parts(
    documents: PartitionedGroups, vocabulary: DataFrame
) -> DataFrame:
    """Replicate the vocabulary entries needed for vectorization to each part of their group."""
    terms = vocabulary.select(*documents.by, "block", "term", "term_index", "idf")
    return documents.copy_terms(terms)


def _sketch_counter_index(by: Sequence[str]) -> Column:
    return F.pmod(F.hash(*by, "block", "term"), F.lit(SKETCH_COUNTERS))


def _sorted_tokens(documents: DataFrame, blocks: Sequence[str]) -> DataFrame:
    """Tokenize and sort each block, so duplicates are adjacent and can be counted within the row."""
    return tokenize_blocks(documents, blocks).withColumn(
        "pieces", F.sort_array("pieces")
    )


def _is_tokenised(documents: DataFrame, blocks: Sequence[str]) -> bool:
    return isinstance(documents.schema[blocks[0]].dataType, ArrayType)


def _is_term(features: FeatureConfig) -> Column:
    return F.col("term").isNotNull() & ~is_stop_word(F.col("term"), features.stop_words)
