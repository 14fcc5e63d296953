"""riskloom: underwriting risk features, lapse features and risk-model evaluation on Spark.

The library turns new-business proposals, insured lives, questionnaire answers,
components, claims and coverage changes into one feature row per insured life,
early-claim labels, historical risk scores and monthly policy histories, then
trains and evaluates a random-forest early-claim model.

Every public function takes and returns Spark DataFrames; the ``jobs`` module
wires them to tables stored as Parquet under one folder.
"""

__all__ = ["jobs", "session"]
