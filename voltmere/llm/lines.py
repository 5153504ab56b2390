"""Remove exact and near-duplicate lines across a corpus.

Lines are normalised to lower-cased words without punctuation. Candidate pairs share a block (see
``blocks``) and pass bucket refinement (see ``sifting``), with no false negatives. Each candidate
pair is then verified by edit distance.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmere.llm.blocks import find_shared_blocks
from voltmere.llm.components import connected_components, with_component
from voltmere.llm.edits import similar_words
from voltmere.llm.frames import (
    annotate,
    join_annotations,
    document_keys,
    select_keyed_texts,
    stored,
    unique_column_name,
    with_struct_fields,
)
from voltmere.llm.linking import linked_groups
from voltmere.llm.sifting import MAX_REFINABLE_BUCKET_SIZE, refine_buckets
from voltmere.llm.tiles import TiledMatcher
from voltmere.llm.words import NOT_ALPHANUMERIC, build_translation_table, fold

_ALPHABET = build_translation_table(NOT_ALPHANUMERIC)
_LINES_SCHEMA = "lines array<struct<number long, size long, text binary>>"
_CLEANED_TYPE = pa.struct(
    {"text": pa.binary(), "n_lines": pa.int64(), "n_removed": pa.int64()}
)


def normal_form(line: bytes) -> tuple[bytes, ...]:
    """Normalise a line to a tuple of lower-cased words."""
    return tuple(fold(line).translate(_ALPHABET).split())


def describe_lines(texts: list[bytes]) -> tuple[list[list[tuple]]]:
    """Return the line number, word count and normalised text of each line that contains words."""
    normalised_docs = (enumerate(map(normal_form, text.split(b"\n"))) for text in texts)
    return (
        [
            [(i, len(words), b" ".join(words)) for i, words in doc if words]
            for doc in normalised_docs
        ],
    )


def remove_repeated_lines(docs: DataFrame, min_percent: int = 80) -> DataFrame:
    """Deduplicate lines in ``text`` and add ``n_lines`` (lines with words) and ``n_removed``.

    Two normalised lines match if their edit similarity (1 - word edits / longer length) is at least
    ``min_percent``. If both are too short for the threshold to allow an edit (under five words at
    80%), they are compared by character instead. Only the occurrence with the smallest id and line
    number is kept from each connected component.

    Lines are split on line feeds. Lines without words are always kept, so null and empty texts are
    unchanged. Duplicate rows count as one document and get the same result; different texts with
    the same id are ordered by hash. Identical lines are pre-aggregated before the shuffle, so a
    line that appears in every document doesn't cause skew.
    """
    texts = select_keyed_texts(docs)
    occurrences = annotate(texts, describe_lines, _LINES_SCHEMA).select(
        "order", "variant", F.inline("lines")
    )
    lines = stored(
        occurrences.groupBy("text", "size")
        .agg(F.min(F.struct("order", "variant", "number")).alias("first"))
        .withColumn("node", F.monotonically_increasing_id()),
        "lines",
        "zstd",
    )
    groups = _group_similar_lines(lines, min_percent)
    retained_col = unique_column_name(docs, "staying")
    retained_by_doc = _first_occurrence_per_group(lines, groups).groupBy(
        "order", "variant"
    )
    annotated = join_annotations(
        docs,
        retained_by_doc.agg(F.collect_list("number").alias(retained_col)),
        **document_keys()
    )
    rebuild_udf = F.arrow_udf(
        _rebuild_texts, "text binary, n_lines long, n_removed long"
    )
    cleaned = rebuild_udf.asNondeterministic()(
        F.col("text").cast("binary"), retained_col
    )
    rebuilt = with_struct_fields(annotated, cleaned, _CLEANED_TYPE.names).drop(
        retained_col
    )
    return rebuilt.withColumn("text", F.col("text").cast("string"))


def _group_similar_lines(lines: DataFrame, min_percent: int) -> DataFrame:
    """Cluster similar lines. Short lines are also matched by character, under negative node ids."""
    word_lines = lines.select("node", "text", "size")
    short_lines = word_lines.filter(
        (F.col("size") * (100 - min_percent)).between(1, 99)
    )
    sequences = word_lines.union(stored(_to_character_tokens(short_lines), "spelled"))
    members, candidates = refine_buckets(
        find_shared_blocks(sequences, min_percent), sequences, min_percent
    )

    def fetch_items(nodes: DataFrame) -> DataFrame:
        item = F.struct("text", (F.col("node") < 0).alias("is_spelled"))
        return candidates.join(nodes, "node").select("node", item.alias("item"))

    matcher = TiledMatcher(min_percent, MAX_REFINABLE_BUCKET_SIZE)
    groups = linked_groups(
        members, fetch_items, partial(_verify_pairs, min_percent), matcher
    )
    endpoints = (
        F.greatest(name, F.bitwise_not(name)).alias(name) for name in groups.columns
    )
    return connected_components(groups.select(*endpoints))


def _to_character_tokens(lines: DataFrame) -> DataFrame:
    """Tokenize by character. Spaces become underscores, which never occur in normalised text."""
    characters = F.split(F.translate(F.col("text").cast("string"), " ", "_"), "")
    return lines.select(
        F.bitwise_not("node").alias("node"),
        F.array_join(characters, " ").cast("binary").alias("text"),
        F.size(characters).cast("long").alias("size"),
    )


def _verify_pairs(min_percent: int, pairs: DataFrame) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        sequences = (
            (line.as_py().split() for line in side)
            for side in (left_texts, right_texts)
        )
        return pa.array(list(map(partial(similar_words, min_percent), *sequences)))

    comparable = pairs.filter(F.col("left.is_spelled") == F.col("right.is_spelled"))
    return comparable.filter(is_similar.asNondeterministic()("left.text", "right.text"))


def _first_occurrence_per_group(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the first occurrence in each group, aggregating only lines that have a match."""
    matched_nodes = groups.select(
        F.explode(F.array("node", "component")).alias("node")
    ).distinct()
    grouped = with_component(lines.join(matched_nodes, "node"), groups).groupBy(
        "component"
    )
    duplicates = matched_nodes.join(
        grouped.agg(F.min_by("node", "first").alias("node")), "node", "anti"
    )
    return lines.join(stored(duplicates, "beaten"), "node", "anti").select("first.*")


def _rebuild_texts(texts: pa.Array, staying: pa.Array) -> pa.Array:
    rows = []
    for text, line_numbers in zip(texts, staying):
        line_numbers = set(line_numbers.as_py() or ())
        lines = (text.as_py() or b"").split(b"\n")
        retained_lines = [
            line
            for i, line in enumerate(lines)
            if i in line_numbers or not normal_form(line)
        ]
        num_removed = len(lines) - len(retained_lines)
        rows.append(
            (
                b"\n".join(retained_lines) if text.is_valid else None,
                len(line_numbers) + num_removed,
                num_removed,
            )
        )
    return pa.array(rows, _CLEANED_TYPE)
