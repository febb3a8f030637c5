"""Word-based scores fitted to judges' verdicts, and how well they do on a run that they haven't seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.operators.evaluation import current_verdicts
from lakeshore.operators.traces import retriever_context, unique_traces

NEVER = 2.0  # above every score, so that nothing passes


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))


def _share(part: Column, whole: Column) -> Column:
    return F.when(F.size(whole) > 0, F.size(part) / F.size(whole)).otherwise(0.0)


def word_scores(traces: DataFrame) -> DataFrame:
    """`trace_id`, `scorer` and `score` for calls with an email, instructions and retrieved documents."""
    calls = unique_traces(traces, ["trace_id", "inputs", "outputs"])
    text = lambda column, name: F.get_json_object(column, f"$.{name}")
    rows = (calls.join(retriever_context(traces).select("trace_id", "context"), "trace_id")
            .select("trace_id", text("outputs", "email").alias("e"), text("inputs", "user_instructions").alias("i"), F.col("context").alias("c"))
            .where("e IS NOT NULL AND i IS NOT NULL AND c IS NOT NULL").withColumns({c: _words(F.col(c)) for c in "eic"}))
    e, i, c = F.col("e"), F.col("i"), F.col("c")
    scores = {"retrieval_groundedness": _share(F.array_intersect(e, c), e), "follows_instructions": _share(F.array_intersect(i, e), i),
              "relevance_to_query": _share(F.array_intersect(e, i), F.array_union(e, i))}
    return rows.select("trace_id", F.explode(F.create_map(*(x for name, s in scores.items() for x in (F.lit(name), s)))).alias("scorer", "score"))


def fit_thresholds(traces: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per scorer, the `threshold` from which a score counts as passed that agrees with most verdicts, and the
    shares of verdicts it agrees with in the runs it was fitted to and in the latest run, which is held out.

    `baseline` is what always giving the held-out run's commoner verdict would reach. Verdicts are added up
    by score first, and running totals over the sorted scores tell how each threshold does."""
    runs = feedback.groupBy("run_id").agg(F.min("created_at").alias("start")).agg(F.max(F.struct("start", "run_id"))["run_id"].alias("latest"))
    verdicts = current_verdicts(feedback).where("passed IS NOT NULL").join(word_scores(traces), ["trace_id", "scorer"]).join(F.broadcast(runs))
    n = lambda condition: F.count_if(condition)
    held, passed = F.col("run_id") == F.col("latest"), F.col("passed")
    counts = verdicts.groupBy("scorer", "score").agg(n(~held & passed).alias("good"), n(~held & ~passed).alias("bad"),
                                                    n(held & passed).alias("held_good"), n(held & ~passed).alias("held_bad"))
    # one more row per scorer for the threshold that nothing reaches
    counts = counts.unionByName(counts.select("scorer", F.lit(NEVER).alias("score"), *(F.lit(0).cast("bigint").alias(c) for c in counts.columns[2:])).distinct())
    by_score = Window.partitionBy("scorer").orderBy("score")
    above, below = by_score.rowsBetween(0, Window.unboundedFollowing), by_score.rowsBetween(Window.unboundedPreceding, -1)
    agreeing = lambda good, bad: F.sum(good).over(above) + F.coalesce(F.sum(bad).over(below), F.lit(0))
    tried = counts.withColumns({"fit": agreeing("good", "bad"), "held": agreeing("held_good", "held_bad")})
    allowed = (F.col("good") + F.col("bad") > 0) | (F.col("score") == NEVER)
    best = F.max_by(F.struct("score", "fit", "held"), F.when(allowed, F.struct("fit", -F.col("score"))))
    total = tried.groupBy("scorer").agg(best.alias("best"), *(F.sum(c).alias(c) for c in ("good", "bad", "held_good", "held_bad")))
    share = lambda part, whole: F.when(whole > 0, part / whole)
    fitted, out = F.col("good") + F.col("bad"), F.col("held_good") + F.col("held_bad")
    return total.where(fitted > 0).select(
        "scorer", F.col("best.score").alias("threshold"), fitted.alias("fitted"), share(F.col("best.fit"), fitted).alias("fit_agreement"),
        out.alias("held_out"), share(F.col("best.held"), out).alias("held_out_agreement"), share(F.greatest("held_good", "held_bad"), out).alias("baseline"))
