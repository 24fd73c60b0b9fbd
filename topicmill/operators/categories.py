"""Transformations on wiki categories, the manually curated counterpart to learned topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    col,
    desc,
    explode,
    lit,
    size,
    substr,
    when,
)

from topicmill.functions.expressions import with_pushdown_barrier
from topicmill.functions.links import extract_category_names, normalise_title
from topicmill.functions.words import split_at_spaces
from topicmill.operators.documents import document_terms
from topicmill.operators.term_statistics import top_terms
from topicmill.sources.lexicon import Lexicon
from topicmill.sources.storage import IterationCheckpoint, materialise

TITLE_PREFIX = "Category:"

# Number of category graph levels to traverse between checkpoints.
_LEVELS_PER_PASS = 4

# A task that aggregates whole categories holds partial and final sums at once, so it gets a third of the usual data.
_TASKS_PER_SHARE = 3
# Smaller tasks save no memory, because Spark allocates memory in whole pages.
_SMALLEST_TASK_TERMS = 100_000
# Names of large categories become literals in the query plan. Any beyond this limit are treated as small categories.
_MAX_LARGE_CATEGORIES = 10_000


def _compute_category_sizes(members: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the total term occurrences across all categories, and the count for each of the largest."""
    sizes = members.rollup("category").agg(F.sum("n_terms").alias("n_terms"))
    largest_sizes = dict(
        sizes.orderBy(desc("n_terms"), asc_nulls_first("category")).take(
            _MAX_LARGE_CATEGORIES + 1
        )
    )
    total_terms = largest_sizes.pop(None, 0)
    return total_terms, largest_sizes


def _rank_category_terms(members: DataFrame, limit: int) -> DataFrame:
    ranked = top_terms(
        members.select("category", split_at_spaces(col("text")).alias("terms")),
        ["category"],
        limit,
    )
    return ranked.selectExpr(
        "category",
        "term_rank",
        "term",
        "corpus_freq AS occurrences",
        "doc_freq AS n_pages",
    )


def top_terms_per_category(
    pages: DataFrame, lexicon: Lexicon, limit: int = 10
) -> DataFrame:
    """Return the most frequent terms in each category's direct member pages. Uncategorised pages are not converted.

    A task sees only a few pages of most categories, so its partial aggregates by category and term would be larger
    than the pages. The page text is repartitioned by category instead, then counted and ranked without another shuffle.
    Partial aggregates are shuffled only for categories too large for one task, or a wiki too small to fill the tasks.
    """
    with_categories = pages.select(
        "text",
        with_pushdown_barrier(extract_category_names(col("text"))).alias("categories"),
    )
    documents = document_terms(with_categories.filter(size("categories") > 0), lexicon)
    term_texts = documents.select(
        "categories",
        array_join("terms", " ").alias("text"),
        size("terms").alias("n_terms"),
    )
    members = materialise(term_texts).select(
        explode("categories").alias("category"), "text", "n_terms"
    )

    spark = pages.sparkSession
    total_terms, largest_sizes = _compute_category_sizes(members)
    n_full_tasks = total_terms // _SMALLEST_TASK_TERMS
    if n_full_tasks < _TASKS_PER_SHARE * spark.sparkContext.defaultParallelism:
        return _rank_category_terms(members, limit)

    n_partitions = min(
        n_full_tasks,
        _TASKS_PER_SHARE * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    skew_threshold = total_terms / n_partitions / 2
    is_large = col("category").isin(
        [
            category
            for category, n_terms in largest_sizes.items()
            if n_terms > skew_threshold
        ]
    )
    # Materialise first, or Spark may sort both rankings in the same tasks.
    large_rankings = materialise(_rank_category_terms(members.filter(is_large), limit))
    small_rankings = _rank_category_terms(
        members.filter(~is_large).repartition(n_partitions, "category"), limit
    )
    return small_rankings.unionByName(large_rankings)


def find_subcategories(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the frontier's distinct child categories per root. An inner join lets Spark split skewed parent keys."""
    children = frontier.join(edges, col("category") == col("parent"))
    return children.select("root_category", col("child").alias("category")).distinct()


def _find_descendant_categories(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search from all roots at once, until a level adds no new categories."""
    checkpoint = IterationCheckpoint("categories")
    level = 0
    initial_frontier = roots.select(
        col("category").alias("root_category"), "category", lit(0).alias("level")
    )
    visited, frontier_size = checkpoint.store_counting(initial_frontier, lit(True))
    while frontier_size:
        frontier = visited.filter(col("level") == level)
        for _ in range(_LEVELS_PER_PASS):
            frontier = find_subcategories(frontier, edges)
            level = level + 1
            visited = visited.unionByName(frontier.withColumn("level", lit(level)))
        min_levels = visited.groupBy("root_category", "category").agg(
            F.min("level").alias("level")
        )
        visited, frontier_size = checkpoint.store_counting(
            min_levels, col("level") == level
        )
    return visited


def build_subcorpora(pages: DataFrame) -> DataFrame:
    """Return all pages under each root category, with their minimum ``depth``. Cycles are handled safely.

    A root category has members but no parent. The traversal uses only category-to-category edges;
    the much larger page table is joined once, at the end.
    """
    title = col("title")
    category_name = normalise_title(substr(title, lit(len(TITLE_PREFIX) + 1)))
    members = materialise(
        pages.select(
            "page_id",
            when(title.startswith(TITLE_PREFIX), category_name).alias("stands_for"),
            explode(extract_category_names(col("text"))).alias("category"),
        )
    )
    links = members.filter("stands_for != ''").selectExpr(
        "category AS parent", "stands_for AS child"
    )
    edges = materialise(links.distinct())
    roots = (
        members.select("category")
        .distinct()
        .join(edges, col("category") == col("child"), "left_anti")
    )
    reachable_pages = members.join(
        _find_descendant_categories(roots, edges), "category"
    )
    return reachable_pages.groupBy("root_category", "page_id").agg(
        (F.min("level") + 1).alias("depth")
    )
