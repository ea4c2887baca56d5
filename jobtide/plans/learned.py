"""Jobs that learn from examples what the rule dictionaries can't express.

Industry classes are learned from the postings that the rules do classify.
Skills are learned from reviewed texts, so that synonyms, transliterations and
short forms count as the skill they stand for.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema
from ..functions import enrich
from ..functions.rules import RuleBook
from ..session import stored
from ..sources.tables import read_table
from . import curate as cur

FEATURES = 1 << 16
# Words that name a skill: Latin with digits and signs, or Korean.
SKILL_WORDS = "[A-Za-z][A-Za-z0-9+#]*|[가-힣]+"
# Least share of a phrase's reviewed texts that ask for the skill, judged cautiously.
LEAST_CERTAINTY = 0.6


# ---------------------------------------------------------------- industries
def fit_industries(examples: DataFrame) -> PipelineModel:
    """Logistic regression on which hashed words occur, fitted on (text, industry_class)."""
    stages = [
        RegexTokenizer(inputCol="text", outputCol="_words", pattern="[^0-9a-z가-힣]+"),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=FEATURES, binary=True),
        StringIndexer(inputCol="industry_class", outputCol="_label", stringOrderType="alphabetAsc"),
    ]
    prepared = Pipeline(stages=stages).fit(examples)
    model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.05, maxIter=25).fit(prepared.transform(examples))
    names = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=prepared.stages[2].labels)
    return PipelineModel([*prepared.stages[:2], model, names])


def rule_labelled_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(export_row, text, industry_class) of every export line, classified by the rules."""
    rows = cur.conformed_exports(spark, tables_dir, distinct=False)
    texts = rows.withColumn("text", enrich.industry_text(F.col("company"), F.col("description"), F.col("title")))
    book = RuleBook.load(spark, tables_dir)
    return texts.select("export_row", "text", enrich.industry_class("company", "industry", "text", book).alias("industry_class"))


def learned_industry_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely industry class of every export line that the rules leave as other."""
    lines = stored(rule_labelled_texts(spark, tables_dir).dropDuplicates(["export_row"]), "industry-texts")
    other = F.col("industry_class") == schema.OTHER_CLASS
    # A posting is listed on many runs but teaches once.
    examples = lines.where(~other).select("text", "industry_class").dropDuplicates(["text"])
    if examples.isEmpty():
        return lines.where(other).select("export_row", "industry_class", F.lit(None).cast("double").alias("certainty"))
    found = fit_industries(examples).transform(lines.where(other).select("export_row", "text"))
    return found.select(
        "export_row", F.col("predicted_class").alias("industry_class"), F.array_max(vector_to_array("probability")).alias("certainty")
    )


# ---------------------------------------------------------------- skills
def skill_phrases(text: Column) -> Column:
    """Words of a text, Korean ones also without up to three last letters (particles), and pairs of neighbouring words."""
    stems = lambda w: F.transform(
        F.sequence(F.greatest(F.length(w) - 3, F.least(F.length(w), F.lit(2))), F.length(w)), lambda n: F.substring(w, F.lit(1), n)
    )
    forms = lambda w: F.when(w.rlike("^[가-힣]"), stems(w)).otherwise(F.array(w))

    def phrases(words: Column) -> Column:
        pairs = F.transform(words, lambda w, i: F.transform(forms(w), lambda form: F.concat_ws(" ", F.get(words, i - 1), form)))
        return F.array_distinct(F.concat(F.flatten(F.transform(words, forms)), F.flatten(pairs)))

    # As the only element of an array, the words are found once and not again for every pair.
    return F.flatten(F.transform(F.array(F.regexp_extract_all(text, F.lit(SKILL_WORDS), F.lit(0))), phrases))


def fit_skill_phrases(reviews: DataFrame) -> DataFrame:
    """(phrase, skill): phrases whose texts nearly always ask for the skill.

    ``reviews`` holds (review_id, text, skills). The share is taken at the lower
    end of its confidence interval, so rare phrases need a clean record.
    """
    said = reviews.select("review_id", "skills", F.explode(skill_phrases(F.col("text"))).alias("phrase"))
    seen = said.groupBy("phrase").agg(F.count(F.lit(1)).alias("n"))
    asked = said.select("phrase", F.explode("skills").alias("skill")).groupBy("phrase", "skill").agg(F.count(F.lit(1)).alias("k"))
    share, n, z = F.col("k") / F.col("n"), F.col("n"), 1.645
    lower = (share + z * z / (2 * n) - z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    return asked.join(seen, "phrase").where(lower >= LEAST_CERTAINTY).select("phrase", "skill")


def extract_skills(texts: DataFrame, phrases: DataFrame, id_col: str) -> DataFrame:
    """(id, skills) of every row of (id, text); no known phrase gives an empty list."""
    said = texts.select(id_col, F.explode(skill_phrases(F.coalesce("text", F.lit("")))).alias("phrase"))
    found = said.join(phrases, "phrase").groupBy(id_col).agg(F.sort_array(F.collect_set("skill")).alias("skills"))
    none = F.array().cast("array<string>")
    return texts.select(id_col).join(found, id_col, "left").select(id_col, F.coalesce("skills", none).alias("skills"))


def learned_skill_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills that each export line's title and description ask for, synonyms included."""
    lines = read_table(spark, tables_dir, "source_exports").select("export_row", F.concat_ws("\n", "title", "description").alias("text"))
    lines = stored(lines.dropDuplicates(["export_row"]).withColumn("text_key", F.sha2("text", 256)), "skill-texts")
    # A posting is listed on many runs; its text is read once.
    texts = lines.select("text_key", "text").dropDuplicates(["text_key"])
    phrases = stored(fit_skill_phrases(read_table(spark, tables_dir, "skill_reviews")), "skill-phrases")
    return lines.join(extract_skills(texts, phrases, "text_key"), "text_key").select("export_row", "skills")
