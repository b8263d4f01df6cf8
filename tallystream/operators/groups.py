"""Groups of editors who work on the same articles.

Editors are linked by what their sets of articles have in common, and whoever can reach each
other over links is one group.  Counting the common articles of all editors of a busy article
would grow with the square of their number, so links are searched in two ways:

- Two editors of few articles are linked as soon as they share the smallest number of articles
  that counts.  Everybody with the same such choice of articles is joined to one of them.
- For the others, articles are taken in order of how many editors they have.  A linked pair shares
  an article early enough in both lists that the rest can still hold enough common ones; busy
  articles come last and hardly ever bring a pair together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.operators.edits import filter_article_edits, read_edit_records
from tallystream.session import stored

# Choices of articles are made for editors of at most this many more than are needed for a link.
MAX_SPARE = 3
# Editors of one article that a single task compares with each other.
BLOCK = 2000


def editor_articles(records: DataFrame) -> DataFrame:
    """The distinct ``user`` and ``title`` of the usable article edits in recorded topic records."""
    edits = read_edit_records(records).where("reason IS NULL").select("edit.user", "edit.title")
    return filter_article_edits(edits.where("user IS NOT NULL")).distinct()


def _article_lists(articles: DataFrame, shared: int) -> DataFrame:
    """Per user the number of their articles and, least edited first, the numbers of those that others edit too.

    A list takes 8 bytes for each article.
    """
    several = articles.groupBy("title").agg(F.count("*").alias("editors")).where("editors > 1")
    numbered = stored(several.orderBy("editors", "title").select("title", F.monotonically_increasing_id().alias("article")),
                      "articles")
    return (articles.join(numbered, "title", "left").groupBy("user")
            .agg(F.count("*").alias("n"), F.sort_array(F.collect_list("article")).alias("articles"))
            .where(F.size("articles") >= shared))


def _links_by_choice(lists: DataFrame, shared: int) -> DataFrame:
    """Join the users who have any ``shared`` articles in common to the first of them."""
    chosen = lists.select("user", "articles", F.array().cast("array<bigint>").alias("choice"), F.lit(0).alias("at"))
    for _ in range(shared):
        rest = F.slice("articles", F.col("at") + 1, F.size("articles"))
        chosen = (chosen.select("user", "articles", "choice", "at", F.posexplode(rest).alias("skipped", "article"))
                  .select("user", "articles", F.array_append("choice", F.col("article")).alias("choice"),
                          (F.col("at") + F.col("skipped") + 1).alias("at")))
    chosen = chosen.select("user", "choice")
    firsts = (chosen.groupBy("choice").agg(F.min("user").alias("first"), F.max("user").alias("last"))
              .where("first < last").select("choice", "first"))
    return chosen.join(firsts, "choice").where("user != first").select(F.col("user").alias("a"), F.col("first").alias("b"))


def _links_by_comparison(lists: DataFrame, shared: int, overlap: int, small: int) -> DataFrame:
    """The linked pairs of users of whom at least one has more than ``small`` articles."""
    percent = 100 + overlap
    # From each article on, ``left`` common ones are possible.
    entries = (lists.select("user", "n", F.size("articles").alias("size"), F.posexplode("articles").alias("at", "article"))
               .withColumn("left", F.col("size") - F.col("at"))
               .where((F.col("left") >= shared) & (F.col("left") * 100 >= F.col("n") * overlap))
               .select("user", "n", "left", "article"))
    busy = (entries.groupBy("article").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1"))
    dealt = (entries.join(busy, "article", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("user"), "blocks")))
    # Every two blocks of an article's editors meet in one place.
    one = dealt.select("article", F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"),
                       F.struct("user", "n", "left").alias("a"))
    other = dealt.select("article", F.explode(F.sequence(F.lit(0).cast("bigint"), "block")).alias("i"), F.col("block").alias("j"),
                         F.struct("user", "n", "left").alias("b"))
    pairs = (one.join(other, ["article", "i", "j"])
             .where("(i < j OR a.user < b.user) AND a.user != b.user")
             .where((F.greatest("a.n", "b.n") > small)
                    & (F.least("a.left", "b.left") * percent >= (F.col("a.n") + F.col("b.n")) * overlap))
             .select(F.least("a.user", "b.user").alias("a"), F.greatest("a.user", "b.user").alias("b")).distinct())
    own = lambda name: lists.select(F.col("user").alias(name), F.struct("n", "articles").alias(f"of_{name}"))
    common = F.size(F.array_intersect("of_a.articles", "of_b.articles"))
    return (pairs.join(own("a"), "a").join(own("b"), "b")
            .where((common >= shared) & (common * percent >= (F.col("of_a.n") + F.col("of_b.n")) * overlap))
            .select("a", "b"))


def editor_links(articles: DataFrame, shared: int = 3, overlap: int = 30) -> DataFrame:
    """Pairs ``a``, ``b`` of users that connect the same groups as all links together.

    Two users are linked if at least ``shared`` of their articles are common, and these are at
    least ``overlap`` percent of the articles that one or both of them edited.
    """
    if shared < 1 or not 0 <= overlap <= 100:
        raise ValueError("shared must be at least 1, and overlap from 0 to 100")
    lists = stored(_article_lists(articles, shared), "editors")
    # Up to this size, ``shared`` common articles are always a large enough part.
    small = shared + MAX_SPARE
    if overlap:
        small = min(small, shared * (100 + overlap) // (2 * overlap))
    return (_links_by_choice(lists.where(F.col("n") <= small), shared)
            .unionByName(_links_by_comparison(lists, shared, overlap, small)))


def connected_groups(links: DataFrame) -> DataFrame:
    """The connected groups of a graph given by its links ``a``, ``b``: ``member`` and ``group``, its smallest member.

    Each round hangs the neighbours of every node on the smallest one among them, first the
    larger neighbours, then the smaller ones, until every group is a star around its smallest
    member.  The number of rounds grows with the logarithm of a group's size, not with its width.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("near")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("low"))
        larger = (both.where("near > node").join(smallest, "node")
                  .select(F.col("near").alias("high"), "low").distinct())
        below = larger.groupBy("high").agg(F.min("low").alias("lowest"))
        smaller = (larger.join(below, "high").where("low != lowest")
                   .select(F.col("low").alias("high"), F.col("lowest").alias("low")))
        edges = stored(smaller.unionByName(below.withColumnRenamed("lowest", "low")).distinct(), "links")
        before, now = now, state(edges)
    return edges.select(F.col("high").alias("member"), F.col("low").alias("group")).unionByName(
        edges.select(F.col("low").alias("member"), F.col("low").alias("group")).distinct())


def editor_groups(articles: DataFrame, shared: int = 3, overlap: int = 30) -> DataFrame:
    """Every linked user with ``group_id``, the first user of their group, and ``editors``, its size.

    Users without a link have no row.  See ``editor_links`` for what links two users.
    """
    members = connected_groups(editor_links(articles, shared, overlap))
    sizes = members.groupBy("group").agg(F.count("*").alias("editors"))
    return members.join(sizes, "group").select(F.col("member").alias("user"), F.col("group").alias("group_id"), "editors")
