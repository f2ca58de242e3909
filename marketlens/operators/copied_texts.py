"""Persons whose review comments nearly repeat those of others, a sign of bought or copied reviews.

Comments are compared as sets of word triples.  Equal sets form one class, so a
text that thousands posted is compared once.  The triples of a set are put in order,
the rarest first.  Near copies differ in so few triples that some two they share
follow one another in both orders, near the start.  So classes meet under such
pairs of neighbours, which other texts hardly ever have in common, and each pair of classes
that meets is checked on the whole sets: no pair of copies is missed, and none is wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import valid_timeline
from marketlens.functions.skew import join_per_key
from marketlens.session import checkpoint_root

WORD = r"[\p{L}\p{Nd}]+"
#: Triples that no more classes than this have count as equally rare.
RARE = 100


def comment_words(text: Column) -> Column:
    """Runs of letters or digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def word_triples(text: Column) -> Column:
    """The runs of three words in a text of words that single spaces part."""
    return F.regexp_extract_all(text, F.lit("(?<![^ ])(?=([^ ]+ [^ ]+ [^ ]+))"), F.lit(1))


def review_comments(orders: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(customer_unique_id, order_id, comment)`` of each comment on a valid order; repeated rows count once."""
    owners = (orders.where(valid_timeline()).select("order_id", "customer_id")
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id"))
    return (reviews.where(F.col("review_comment_message").isNotNull()).distinct().join(owners, "order_id")
            .select("customer_unique_id", "order_id", F.col("review_comment_message").alias("comment")))


def _neighbour_keys(classes: DataFrame, share: float) -> DataFrame:
    """``(key, class, size)``: sets that agree in ``share`` of all triples in either have a key in common.

    Each triple that only one of two sets has parts one pair of neighbours among the triples of both.
    If they agree in more than two thirds, there are too few to part all, and one of the
    first ``2 * (1 - share) * size`` pairs, plus one, is whole.  Below that, single triples are the keys.
    """
    run = 2 if share > 2 / 3 else 1
    triples = (classes.select("class", F.explode(F.array_distinct(word_triples(F.col("text")))).alias("triple"))
               .select("class", F.xxhash64("triple").alias("triple")))
    common = triples.groupBy("triple").agg(F.count(F.lit(1)).alias("classes")).where(F.col("classes") > RARE)
    ordered = (triples.join(common, "triple", "left").groupBy("class")
               .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("classes", F.lit(0)).alias("classes"), "triple"))).alias("rarest")))
    size = F.size("rarest")
    keys = F.least(F.floor(F.lit(run * (1 - share)) * size + F.lit(1e-9)) + 1, size - (run - 1)).cast("int")
    key = lambda i: F.xxhash64(*[F.get("rarest", i + k)["triple"] for k in range(run)])
    return (ordered.where(size >= run)
            .select("class", size.alias("size"), F.explode(F.transform(F.sequence(F.lit(0), keys - 1), key)).alias("key")))


def _similar_classes(classes: DataFrame, share: float) -> DataFrame:
    """``(a, b)``, both ways, of the classes whose sets agree in ``share`` of all triples in either."""
    least = lambda size: F.ceil(F.lit(share) * size - F.lit(1e-9))
    keys = _neighbour_keys(classes, share)
    a, b = (keys.select("key", F.col("class").alias(n), F.col("size").alias(f"_{n}")) for n in "ab")
    met = (a.join(b, "key").where((F.col("a") < F.col("b")) & (F.col("_a") >= least(F.col("_b"))) & (F.col("_b") >= least(F.col("_a"))))
           .select("a", "b", (F.col("_a") + F.col("_b")).alias("sizes")).distinct())
    both = F.size(F.array_intersect(word_triples(F.col("_ta")), word_triples(F.col("_tb"))))
    pairs = (met.join(classes.select(F.col("class").alias("a"), F.col("text").alias("_ta")), "a")
             .join(classes.select(F.col("class").alias("b"), F.col("text").alias("_tb")), "b")
             .where(F.lit(1 + share) * both >= F.lit(share) * F.col("sizes") - F.lit(1e-9)).select("a", "b"))
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def copied_review_texts(comments: DataFrame, share: float = 0.8, least_words: int = 8, comments_over: int = 2) -> DataFrame:
    """Persons with more than ``comments_over`` comments that are copies of another person's.

    ``comments`` has ``customer_unique_id`` and ``comment``, a row per comment.
    A comment has a copy by someone else if the smallest and the largest person
    among all who posted its like differ, so no pairs of persons are made to
    find out.  Only for the few persons reported the others are listed and counted.
    """
    checkpoint_root(comments.sparkSession)
    words = comments.select("customer_unique_id", comment_words(F.col("comment")).alias("words")).where(F.size("words") >= least_words)
    triples = F.array_sort(F.array_distinct(word_triples(F.col("text"))))
    posted = (words.select("customer_unique_id", F.concat_ws(" ", "words").alias("text"))
              .select("customer_unique_id", "text", F.unhex(F.md5(F.concat_ws("\n", triples))).alias("class"))
              .groupBy("class", "customer_unique_id").agg(F.count(F.lit(1)).alias("n"), F.min("text").alias("text")).checkpoint())
    classes = posted.groupBy("class").agg(F.min("text").alias("text"), F.min("customer_unique_id").alias("low"),
                                          F.max("customer_unique_id").alias("high")).checkpoint()
    own = classes.select(F.col("class").alias("a"), F.col("class").alias("b"))
    links = _similar_classes(classes, share).unionByName(own).checkpoint()

    ends = (links.join(classes.select(F.col("class").alias("b"), "low", "high"), "b")
            .groupBy(F.col("a").alias("class")).agg(F.min("low").alias("low"), F.max("high").alias("high")))
    shared = ends.where("low < high").select("class", F.lit(True).alias("_shared"))
    copies = join_per_key(posted.drop("text"), shared, "class", "customer_unique_id").drop("_shared")
    flagged = copies.groupBy("customer_unique_id").agg(F.sum("n").alias("copied_comments")).where(F.col("copied_comments") > comments_over)

    # A class is looked up once per person and like class, then persons are counted once.
    asked = (copies.join(flagged.select("customer_unique_id"), "customer_unique_id")
             .join(links.withColumnRenamed("a", "class"), "class").select("customer_unique_id", F.col("b").alias("class")).distinct())
    others = (asked.join(posted.select("class", F.col("customer_unique_id").alias("other")), "class")
              .where(F.col("other") != F.col("customer_unique_id")).select("customer_unique_id", "other").distinct()
              .groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("other_persons")))
    return flagged.join(others, "customer_unique_id").select("customer_unique_id", "copied_comments", "other_persons")
