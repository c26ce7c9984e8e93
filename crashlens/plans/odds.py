"""How each recorded factor bears on the odds of being killed."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.plans.release import PERSON
from crashlens.session import work_path

FACTORS = ["PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "PRSN_TYPE_ID", "PRSN_GNDR_ID", "AGE_GROUP"]
_RESULT = "FACTOR string, LABEL string, CASES bigint, KILLED bigint, ODDS_RATIO double"


def _refine(scored: DataFrame, names: list[str], coefficients: np.ndarray) -> np.ndarray:
    """One step of Newton's method, which makes nearly fitted coefficients exact.

    The constant comes first and is not penalised.  Sums are kept for each
    pair of labels that occurs; labels are categories, so there are few.
    """
    chance = vector_to_array("probability")[1]
    every = F.concat(F.array(F.lit("")), F.col("labels")).alias("every")
    rows = scored.select(every, (F.col("cases") * (F.col("killed") - chance)).alias("slope"), (F.col("cases") * chance * (1 - chance)).alias("bend"))
    rows = rows.select(F.explode("every").alias("a"), "every", "slope", "bend").select("a", F.explode("every").alias("b"), "slope", "bend")
    at = {name: k for k, name in enumerate(["", *names])}
    penalty = np.array([0.0] + [1.0] * len(names))
    slopes, bends = -penalty * coefficients, np.diag(penalty)
    for a, b, slope, bend in rows.groupBy("a", "b").agg(F.sum("slope"), F.sum("bend")).collect():
        bends[at[a], at[b]] += bend
        if b == "":
            slopes[at[a]] += slope
    return coefficients + np.linalg.solve(bends, slopes)


def death_odds_ratios(persons: DataFrame) -> DataFrame:
    """The odds ratio of being killed for every label of every factor, the other factors held equal.

    A logistic regression with a ridge penalty of half the sum of squared
    coefficients; a ratio of 1 is the average.  NULL is a label of its own.
    Persons of unknown severity are left out.  Cases with equal labels are
    counted first, so the regression reads combinations and not persons.
    Without a killed case, or without any other, there are no rows.
    """
    spark = persons.sparkSession
    known = persons.where("PRSN_INJRY_SEV_ID NOT IN ('UNKNOWN', 'NA')")
    age = (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int").cast("string")
    cases = known.withColumn("AGE_GROUP", age).select(*PERSON, *FACTORS, (F.col("PRSN_INJRY_SEV_ID") == "KILLED").cast("double").alias("killed")).distinct()
    # The name alone stands for NULL, which no label can be mistaken for.
    labels = F.array(*(F.coalesce(F.concat(F.lit(f"{name}="), F.col(name)), F.lit(name)) for name in FACTORS))
    path = work_path(spark, "cases")
    cases.groupBy(labels.alias("labels"), "killed").agg(F.count("*").cast("double").alias("cases")).write.parquet(path)
    cases = spark.read.parquet(path)
    outcomes = {r.killed: r.n for r in cases.groupBy("killed").agg(F.sum("cases").alias("n")).collect()}
    if len(outcomes) < 2:
        return spark.createDataFrame([], _RESULT)

    vectors = CountVectorizer(inputCol="labels", outputCol="features", vocabSize=2**31 - 1).fit(cases)
    # Spark divides the likelihood by the number of cases, so the penalty is divided as well.
    fit = LogisticRegression(labelCol="killed", weightCol="cases", regParam=1 / sum(outcomes.values()), standardization=False, tol=1e-13, maxIter=1000)
    features = vectors.transform(cases)
    # A fitted model holds its session, which cannot be sent to tasks once it has observed a query; a loaded one does not.
    fit.fit(features).save(path := work_path(spark, "odds_model"))
    model = LogisticRegressionModel.load(path)
    coefficients = _refine(model.transform(features), vectors.vocabulary, np.array([model.intercept, *model.coefficients.toArray()]))
    ratios = spark.createDataFrame(list(zip(vectors.vocabulary, coefficients[1:].tolist())), "label string, coefficient double")
    counts = cases.select(F.explode("labels").alias("label"), "cases", "killed").groupBy("label").agg(F.sum("cases").alias("n"), F.sum(F.col("cases") * F.col("killed")).alias("killed"))
    name = F.substring_index("label", "=", 1)
    return counts.join(ratios, "label").select(
        name.alias("FACTOR"), F.when(F.col("label") != name, F.expr("substring(label, instr(label, '=') + 1)")).alias("LABEL"),
        F.col("n").cast("long").alias("CASES"), F.col("killed").cast("long").alias("KILLED"), F.exp("coefficient").alias("ODDS_RATIO"),
    )
