"""Which requested invitations to send, so that no expert is flooded.

The rule is greedy: go down all pairs from the best score and take each one whose
question and expert both have room. Its result doesn't need that single pass. A pair
that is among the best open ones of its question and of its expert, as many as each has
room for, will be taken whatever happens to the others, so all such pairs are taken at
once, full questions and experts leave, and the rest goes on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askroute.operators.ranking import score_order, top_k_within_groups
from askroute.session import cut_lineage


def _with_less_room(open_: DataFrame, taken: DataFrame, key: str, room: str) -> DataFrame:
    """Lower the room of every key by its taken pairs, and drop the pairs of full ones."""
    used = taken.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("_used"))
    left = F.col(room) - F.coalesce("_used", F.lit(0))
    return open_.join(used, key, "left").withColumn(room, left).where(F.col(room) > 0).drop("_used")


def assign_invitations(scored: DataFrame, per_question: int = 5, per_expert: int = 5) -> DataFrame:
    """(q_id, pos, u_id, score): the pairs that are taken from the best score down while both sides have room.

    ``scored`` has one row (q_id, u_id, score) per pair. Scores are compared after
    rounding to nine decimals; ties go to the smaller q_id, then the smaller u_id.
    """
    open_ = cut_lineage(scored.select("q_id", "u_id", "score", F.lit(per_question).alias("q_room"), F.lit(per_expert).alias("u_room")))
    rounds: list[DataFrame] = []
    while not open_.isEmpty():
        of_questions = top_k_within_groups(open_, "q_id", score_order("score", "u_id"), per_question).where("pos <= q_room")
        of_experts = top_k_within_groups(open_, "u_id", score_order("score", "q_id"), per_expert).where("pos <= u_room")
        taken = cut_lineage(of_questions.select("q_id", "u_id", "score").join(of_experts.select("q_id", "u_id"), ["q_id", "u_id"]))
        rounds.append(taken)
        rest = open_.join(taken, ["q_id", "u_id"], "left_anti")
        open_ = cut_lineage(_with_less_room(_with_less_room(rest, taken, "q_id", "q_room"), taken, "u_id", "u_room"))
    chosen = reduce(DataFrame.unionAll, rounds) if rounds else open_.select("q_id", "u_id", "score")
    place = F.row_number().over(Window.partitionBy("q_id").orderBy(*score_order("score", "u_id")))
    return chosen.select("q_id", place.alias("pos"), "u_id", "score")
