"""Questionnaire answers that arrive after the decision engine has judged the life."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.schemas import SCHEMAS
from riskloom.streaming.state import BATCH_COLUMN, read_stream, state_folders, stored_before

#: An answer is of interest for so many hours after the decision.
HOURS = 720
RESULT = ("proposal_number bigint, client_id bigint, decided timestamp_ntz, final_decision string, "
          "answered timestamp_ntz, question_locator string, answer string")
#: Answers and decisions in one form; what the other kind has is null.
RECORD = ("is_answer boolean, proposal_number bigint, client_id bigint, dated timestamp_ntz, final_decision string, "
          "question_locator string, answer string")


def records(answers: DataFrame, decisions: DataFrame) -> DataFrame:
    """Both tables as one stream of records with a date."""
    nothing = F.lit(None).cast("string")
    life = ["proposal_number", "client_id", F.col("created_date").alias("dated")]
    given = answers.select(F.lit(True).alias("is_answer"), *life, nothing.alias("final_decision"), "question_locator", "answer")
    judged = decisions.select(F.lit(False).alias("is_answer"), *life, "final_decision", nothing.alias("question_locator"), nothing.alias("answer"))
    return given.union(judged).where(F.col("dated").isNotNull())


def in_time_from(seen: DataFrame, late_days: int) -> Column | None:
    """Date from which records are still in time: ``late_days`` before the newest of the table that is behind.

    None until both tables have records.
    """
    newest = seen.groupBy("is_answer").agg(F.max("dated").alias("dated"))
    row = newest.agg(F.count(F.lit(1)).alias("tables"), (F.min("dated") - F.expr(f"INTERVAL {late_days} DAYS")).alias("since")).first()
    # As text, since a time without zone must not be read in that of the session.
    return F.lit(row["since"].isoformat()).cast("timestamp_ntz") if row["tables"] == 2 else None


def new_matches(earlier: DataFrame, arrived: DataFrame) -> DataFrame:
    """Each decision with the life's answers dated up to 720 hours after it, if one of the two has just arrived.

    Repeated records count once, also when the first of them came earlier.
    """
    both = earlier.withColumn("new", F.lit(False)).union(arrived.withColumn("new", F.lit(True)))
    given = both.where("is_answer").select("proposal_number", "client_id", F.col("dated").alias("answered"), "question_locator", "answer", F.col("new").alias("new_answer"))
    judged = (both.where("NOT is_answer").groupBy("proposal_number", "client_id", F.col("dated").alias("decided"), "final_decision")
              .agg(F.min("new").alias("new_decision")))
    in_time = F.expr(f"answered > decided AND answered <= decided + INTERVAL {HOURS} HOURS")
    return (given.join(judged, ["proposal_number", "client_id"]).where(in_time)
            .groupBy("proposal_number", "client_id", "decided", "final_decision", "answered", "question_locator", "answer")
            .agg(F.min(F.col("new_answer") | F.col("new_decision")).alias("new")).where("new").drop("new"))


def answers_after_decision_stream(spark: SparkSession, answers: str, decisions: str, root: str, files_per_batch: int | None = None,
                                  late_days: int = 30) -> DataFrame:
    """Run both streams to the end of the files at hand and return all matches found so far.

    Of every batch only the records that later ones can still match are kept. A restart continues after
    the last finished batch; one that is run again replaces what it wrote, so no row is lost or repeated.
    """
    store, checkpoint = state_folders(spark, [answers, decisions], os.path.join(root, "late_answers"))
    matches, recent = os.path.join(store, "matches"), os.path.join(store, "recent")

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = stored_before(batch.sparkSession, recent, RECORD, batch_id)
        since = in_time_from(earlier, late_days)
        arrived = batch if since is None else batch.where(F.col("dated") >= since)
        new_matches(earlier, arrived).write.mode("overwrite").parquet(os.path.join(matches, f"{BATCH_COLUMN}={batch_id}"))
        since = in_time_from(earlier.union(arrived), late_days)
        kept = arrived if since is None else arrived.where(F.col("dated") >= since - F.expr(f"INTERVAL {HOURS} HOURS"))
        kept.write.mode("overwrite").parquet(os.path.join(recent, f"{BATCH_COLUMN}={batch_id}"))

    both = records(read_stream(spark, answers, SCHEMAS["answers"], files_per_batch),
                   read_stream(spark, decisions, SCHEMAS["decision_outcomes"], files_per_batch))
    (both.writeStream.foreachBatch(match_batch).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return stored_before(spark, matches, RESULT)
