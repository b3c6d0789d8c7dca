"""Remove lines that recur across documents, including variants that differ only in their field values.

Lines are parsed like log messages, using a fixed-depth parse tree (He, Zhu, Zheng and Lyu: Drain, 2017).

1. Value-like tokens are masked: tokens containing a digit, email addresses and URLs.
2. The token count and the leading tokens assign each line to a *leaf* of the tree.
3. Within a leaf, two lines are *similar* if enough token positions match. Each connected component of
   similar lines forms one template, and the positions where they differ become variable fields.

The sequential parser compares a line with every template in its leaf. Here, small leaves use an all-pairs
comparison. In large leaves, every line is first compared with a single anchor line, which resolves large
groups of variants cheaply. The remaining candidate pairs come from a prefix filter with no false negatives.
A *cell* is a (leaf, position, token) triple, and two similar lines must share one of their rarest cells.
Each line is compared with one hub line per such cell, which merges most variants of a template into a
cluster (the ``family`` column). It is then compared with all lines from other clusters that share the cell.
The result equals an all-pairs comparison regardless of row order, and no large leaf ends up in a single task.
Only built-in Spark functions are used. Lines are identified by 64-bit hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from kerbside.llm.frames import (
    WORD_PATTERN,
    document_key,
    to_keyed_rows,
    bind_once,
    stage,
    staged,
    add_column_suffix,
)
from kerbside.operators.graphs import connected_components

WILDCARD = "<*>"

# A printable ASCII token containing a digit, an at sign or a URL scheme.
_VALUE_PATTERN = r"(?<![^ ])(?=[!-~]*?(?:[0-9@]|://))[!-~]++(?![^ ])"
# A digit, an at sign or whitespace other than a space. Java matches listed characters faster than ranges.
_SPECIAL_CHAR_PATTERN = r"[0123456789@\t\n\x0B\f\r]"
_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]+"
# Up to this many distinct lines per leaf, an all-pairs comparison is cheaper than shuffling exploded tokens.
_MAX_SMALL_LEAF_LINES = 64
# Lines that share a cell are distributed across tasks in chunks of roughly this size.
_LINES_PER_CHUNK = 256


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and thresholds for detecting recurring templates.

    The first ``depth`` tokens determine the leaf. Two lines in a leaf are similar if the fraction of
    matching positions is at least ``similarity``. A template recurs if it appears in two distinct texts;
    exact duplicates of a document count once, since duplication doesn't make its lines boilerplate.

    Lines with fewer than ``long_tokens`` tokens can match by chance, so their template must appear in
    ``min_documents`` texts. Some writing systems use few spaces, so two texts are still enough if they
    share an identical masked line of at least ``long_bytes`` bytes.
    """

    depth: int = 2
    similarity: float = 0.6
    min_documents: int = 5
    long_tokens: int = 8
    long_bytes: int = 40

    def __post_init__(self):
        if self.depth < 1 or not 0 < self.similarity <= 1 or self.min_documents < 2:
            raise ValueError(
                "depth must be at least 1, similarity in (0, 1] and min_documents at least 2"
            )


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove lines matching recurring templates from ``text``, and add their count as ``n_dropped_lines``.

    All rows and other columns are preserved. Text is split on line feeds; retained lines are unchanged,
    and blank lines are always retained. Null text stays null, and text with every line removed becomes empty.
    Identical texts get identical results regardless of ``doc_id``, which may be null or duplicated.

    With ``keep_first``, each template is retained in the text with the smallest id (nulls last) that
    contains it, so one copy of the content shared by near-duplicates is preserved.
    """
    joined = to_keyed_rows(docs).join(
        _prevent_broadcast(_find_lines_to_drop(docs, tree, keep_first)), "key", "left"
    )

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    text = when(isnull("dropped"), col("row.text")).otherwise(
        bind_once(split("row.text", "\n"), join_retained_lines)
    )
    n_dropped = coalesce(array_size("dropped"), lit(0)).cast("long")
    cleaned = col("row").withField("text", text).withField("n_dropped_lines", n_dropped)
    return joined.select(cleaned.alias("row")).select("row.*")


@staged
def recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each wildcarded ``template`` that ``drop_template_lines`` removes, with ``n_texts`` and ``n_lines``."""
    occurrences, lines = _parse_templates(docs, tree)
    representatives = lines.select(
        col("line").alias("leader"), col("masked").alias("wording")
    )
    matches = posexplode(
        _token_matches(split("masked", " "), split("wording", " "))
    ).alias("field", "agrees")
    variable_fields = (
        lines.join(representatives, "leader")
        .select("leader", matches)
        .filter(~col("agrees"))
        .distinct()
    )
    wildcards = variable_fields.groupBy("leader").agg(
        collect_list("field").alias("wildcards")
    )
    templates = (
        _find_recurring_templates(occurrences, tree)
        .join(representatives, "leader")
        .join(wildcards, "leader", "left")
    )
    tokens = transform(
        split("wording", " "),
        lambda token, i: when(array_contains("wildcards", i), WILDCARD).otherwise(
            token
        ),
    )
    return templates.select(
        array_join(tokens, " ").alias("template"), "n_texts", "n_lines"
    )


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for data that grows with the corpus but compresses well enough to be auto-broadcast."""
    return df.hint("merge")


@staged
def _find_lines_to_drop(
    docs: DataFrame, tree: TemplateTree, keep_first: bool
) -> DataFrame:
    occurrences, _ = _parse_templates(docs, tree)
    lines_to_drop = occurrences.join(
        stage(_find_recurring_templates(occurrences, tree)), "leader"
    )
    if keep_first:
        lines_to_drop = lines_to_drop.filter(col("key.text_hash") != col("first_text"))
    return lines_to_drop.groupBy("key").agg(collect_set("number").alias("dropped"))


def _find_recurring_templates(occurrences: DataFrame, tree: TemplateTree) -> DataFrame:
    by_text = occurrences.groupBy("leader", "key.text_hash").agg(
        F.min("key.doc_id").alias("doc_id"),
        count("*").alias("n_lines"),
        F.max("is_long").alias("is_long"),
    )
    templates = by_text.groupBy("leader").agg(
        count("*").alias("n_texts"),
        F.sum("n_lines").alias("n_lines"),
        F.max("is_long").alias("is_long"),
        F.min(struct(isnull("doc_id"), "doc_id", "text_hash"))["text_hash"].alias(
            "first_text"
        ),
    )
    return templates.filter(
        col("n_texts") >= when(col("is_long"), 2).otherwise(tree.min_documents)
    )


def _parse_templates(
    docs: DataFrame, tree: TemplateTree
) -> tuple[DataFrame, DataFrame]:
    """Return the line occurrences and distinct lines for leaves that can contain a recurring template.

    Both DataFrames include ``leader``, the template's representative line, and an ``is_long`` flag.
    """
    occurrences = stage(_extract_line_occurrences(docs, tree))
    is_repeat = (F.min("key.text_hash") != F.max("key.text_hash")).alias("is_repeat")
    distinct_lines = stage(
        occurrences.groupBy("leaf", "line").agg(
            is_repeat, F.min("occurrence").alias("occurrence")
        )
    )
    leaves = distinct_lines.groupBy("leaf").agg(
        count("*").alias("leaf_size"), F.max("is_repeat").alias("has_repeat")
    )
    candidate_leaves = stage(
        leaves.filter("leaf_size > 1 OR has_repeat").select("leaf", "leaf_size")
    )
    masked_lines = _prevent_broadcast(occurrences.select("occurrence", "masked"))
    candidates = stage(
        distinct_lines.join(_prevent_broadcast(candidate_leaves), "leaf").join(
            masked_lines, "occurrence"
        )
    )

    representatives = _find_representatives(candidates.filter("leaf_size > 1"), tree)
    is_long_repeat = col("is_repeat") & (octet_length("masked") >= tree.long_bytes)
    is_long = (_count_tokens("masked") >= tree.long_tokens) | is_long_repeat
    lines = candidates.withColumn("is_long", is_long).join(
        representatives, "line", "left"
    )
    lines = lines.withColumn("leader", coalesce("leader", "line"))
    labeled = occurrences.join(
        _prevent_broadcast(stage(lines.select("line", "leader", "is_long"))), "line"
    )
    return stage(labeled.select("key", "number", "leader", "is_long")), lines


def _extract_line_occurrences(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    # Including a generated id prevents Spark from rehashing the full text for every exploded line.
    texts = docs.select(
        struct(document_key(), monotonically_increasing_id()).alias("document"), "text"
    )
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("number", "raw")
    )
    masked = _with_masked_line(lines.filter(col("raw").rlike(WORD_PATTERN))).select(
        "document.key", "number", "masked"
    )
    return masked.withColumns(
        {
            "occurrence": monotonically_increasing_id(),
            "line": xxhash64("masked"),
            "leaf": xxhash64(
                _count_tokens("masked"), substring_index("masked", " ", tree.depth)
            ),
        }
    )


def _with_masked_line(lines: DataFrame) -> DataFrame:
    """Add ``masked``: ``raw`` with whitespace normalized and, unless no letters would remain, values masked."""
    raw = col("raw")
    is_plain = col("is_plain")
    masked = col("masked")
    # Use a separate column for each step; otherwise Spark recomputes it in every branch that references it.
    lines = lines.withColumn(
        "is_plain",
        ~(raw.rlike(_SPECIAL_CHAR_PATTERN) | raw.contains("  ") | raw.contains("://")),
    )
    lines = lines.withColumn(
        "spaced",
        trim(
            when(is_plain, raw).otherwise(regexp_replace(raw, _WHITESPACE_PATTERN, " "))
        ),
    )
    lines = lines.withColumn(
        "masked", when(~is_plain, regexp_replace("spaced", _VALUE_PATTERN, WILDCARD))
    )
    return lines.withColumn(
        "masked", when(masked.rlike(r"\p{L}"), masked).otherwise(col("spaced"))
    )


@staged
def _find_representatives(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the representative (``leader``) of each ``line`` that is similar to another line."""
    is_small = col("leaf_size") <= _MAX_SMALL_LEAF_LINES
    edges = _link_small_leaves(lines.filter(is_small), tree)
    large_leaf_lines = lines.filter(~is_small)
    if not large_leaf_lines.isEmpty():
        edges = edges.union(_link_large_leaves(large_leaf_lines, tree))
    return connected_components(edges).toDF("line", "leader")


@staged
def _link_small_leaves(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return all pairs of similar lines. Each line is shuffled once as a string and tokenized afterwards."""
    tokens = lines.repartition("leaf").select(
        "leaf", "line", split("masked", " ").alias("tokens")
    )
    pairs = add_column_suffix(tokens, "a").join(
        _prevent_broadcast(add_column_suffix(tokens, "b")),
        col("leaf_a") == col("leaf_b"),
    )
    similar_pairs = pairs.filter("line_a < line_b").filter(
        _is_similar(col("tokens_a"), col("tokens_b"), tree)
    )
    return similar_pairs.select("line_a", "line_b")


@staged
def _link_large_leaves(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return enough edges between lines to make each template a connected component."""
    anchored = _assign_anchors(lines, tree)
    lines = _find_unresolved_lines(anchored, tree)
    postings = _explode_prefixes(lines, tree)
    hubs = stage(postings.groupBy("cell").agg(F.min("line").alias("line_b")))
    hub_pairs = (
        postings.join(hubs, "cell")
        .select(col("line").alias("line_a"), "line_b")
        .filter("line_a != line_b")
    )
    edges = _filter_similar_pairs(hub_pairs, lines, tree).union(
        anchored.select("line", "anchor")
    )
    clusters = stage(connected_components(edges).toDF("line", "family"))

    members = postings.join(clusters, "line", "left").withColumn(
        "family", coalesce("family", "line")
    )
    return _filter_similar_pairs(_find_cross_cluster_pairs(members), lines, tree).union(
        clusters
    )


@staged
def _assign_anchors(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Assign each line an ``anchor``: the first line of its leaf if the two are similar, otherwise the line itself."""
    first_lines = stage(
        lines.groupBy("leaf").agg(F.min(struct("line", "masked")).alias("first"))
    )
    matches = _token_matches(split("masked", " "), split("first.masked", " "))
    lines = lines.join(first_lines, "leaf").withColumn("agrees", matches)
    lines = lines.withColumns(
        {"n_tokens": size("agrees"), "n_agreed": size(array_remove("agrees", False))}
    )
    lines = lines.withColumn(
        "is_tied", col("n_agreed") / col("n_tokens") >= tree.similarity
    )
    anchor = when(col("is_tied"), col("first.line")).otherwise(col("line"))
    return lines.select(
        "line",
        "leaf",
        "masked",
        "n_tokens",
        "n_agreed",
        "is_tied",
        anchor.alias("anchor"),
    )


@staged
def _find_unresolved_lines(anchored: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return lines that did not match their leaf's first line, plus matched lines that could be similar to them."""
    unmatched_stats = stage(
        anchored.filter("NOT is_tied")
        .groupBy("leaf")
        .agg(F.max("n_agreed").alias("most_agreed"))
    )
    # A line can only agree with an unmatched line where it differs from the first line or the unmatched line doesn't.
    max_similarity = (col("n_tokens") - col("n_agreed") + col("most_agreed")) / col(
        "n_tokens"
    )
    return anchored.join(unmatched_stats, "leaf").filter(
        max_similarity >= tree.similarity
    )


@staged
def _explode_prefixes(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Pair each ``line`` with every ``cell`` that could be the rarest shared with a similar line of another ``anchor``."""
    tokens = lines.select("*", posexplode(split("masked", " ")).alias("at", "token"))
    cells = tokens.select(
        "line", "anchor", "n_tokens", xxhash64("leaf", "at", "token").alias("cell")
    )
    aggregations = count("*").alias("holders"), (
        F.min("anchor") != F.max("anchor")
    ).alias("is_shared")
    shared_cells = stage(
        cells.groupBy("cell")
        .agg(*aggregations)
        .filter("is_shared")
        .select("cell", "holders")
    )
    frequency_window = Window.partitionBy("line").orderBy(desc("holders"), desc("cell"))
    ranked = cells.join(shared_cells, "cell").withColumn(
        "rank", row_number().over(frequency_window)
    )
    # The overlap of two lines is bounded by their rarest shared cell plus all cells ranked before it.
    return ranked.filter(col("rank") / col("n_tokens") >= tree.similarity).select(
        "line", "cell"
    )


@staged
def _find_cross_cluster_pairs(members: DataFrame) -> DataFrame:
    """Return all pairs of lines that share a ``cell`` but belong to different clusters (``family``)."""
    members = stage(members)
    n_chunks = ceil(count("*") / _LINES_PER_CHUNK)
    is_mixed = F.min("family") != F.max("family")
    cells = stage(
        members.groupBy("cell")
        .agg(n_chunks.alias("n_parts"), is_mixed.alias("is_mixed"))
        .filter("is_mixed")
    )
    groups = stage(
        members.join(cells, "cell")
        .groupBy("cell", "family", "n_parts")
        .agg(n_chunks.alias("n_pieces"))
    )
    salt_columns = {"part": pmod("line", "n_parts"), "piece": pmod("line", "n_pieces")}
    members = stage(members.join(groups, ["cell", "family"]).withColumns(salt_columns))

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    # Join lines to clusters before expanding to their members, so intra-cluster pairs are never generated.
    left_lines = members.select(
        "cell", "part", col("line").alias("line_a"), col("family").alias("family_a")
    )
    clusters = groups.select(
        "cell", "family", "n_pieces", explode_range("n_parts").alias("part")
    )
    candidates = left_lines.join(_prevent_broadcast(clusters), ["cell", "part"]).filter(
        "family_a < family"
    )
    candidates = candidates.select(
        "line_a", "cell", "family", explode_range("n_pieces").alias("piece")
    )
    right_lines = members.select("cell", "family", "piece", col("line").alias("line_b"))
    return (
        candidates.join(right_lines, ["cell", "family", "piece"])
        .select("line_a", "line_b")
        .distinct()
    )


@staged
def _filter_similar_pairs(
    pairs: DataFrame, lines: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return the (``line_a``, ``line_b``) pairs that meet the similarity threshold."""
    masked_lines = lines.select("line", "masked")
    pairs = (
        pairs.distinct()
        .join(add_column_suffix(masked_lines, "a"), "line_a")
        .join(add_column_suffix(masked_lines, "b"), "line_b")
    )
    return pairs.filter(
        _is_similar(split("masked_a", " "), split("masked_b", " "), tree)
    ).select("line_a", "line_b")


def _is_similar(tokens_a: Column, tokens_b: Column, tree: TemplateTree) -> Column:
    similarity = bind_once(
        _token_matches(tokens_a, tokens_b),
        lambda matches: size(array_remove(matches, False)) / size(matches),
    )
    return similarity >= tree.similarity


def _token_matches(tokens_a: Column, tokens_b: Column) -> Column:
    return zip_with(tokens_a, tokens_b, lambda a, b: a == b)


def _count_tokens(line_col: str) -> Column:
    return octet_length(line_col) - octet_length(replace(line_col, lit(" "))) + 1
