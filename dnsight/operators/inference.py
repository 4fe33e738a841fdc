"""Proposing a category and family for client addresses from their query profiles.

Each client address gets a profile over its whole history: the share of
its queries going to each vendor category, the share falling in each
local hour of day, and its volume. Devices in the register with a
category (and a friendly name, for the family) are the labelled
examples; a multinomial logistic regression learnt on them proposes a
category and family, with the model's probability, for every client
address that has no labelled device row.

Profiles are one row per client built by grouped counts and pivots over
fixed value lists, so their cost grows with the log but the training set
stays one row per address.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsight.functions import timeutil as tu
from dnsight.functions.domains import DOMAIN_RULES, clean_domain, device_group, domain_category
from dnsight.operators.enrich import distinct_logs

CATEGORIES = tuple(dict.fromkeys([name for name, _ in DOMAIN_RULES] + ["Other"]))
HOURS = tuple(range(24))


def _cat_col(name: str) -> str:
    return "cat_" + "".join(ch if ch.isalnum() else "_" for ch in name)


FEATURES = (
    *(_cat_col(c) for c in CATEGORIES),
    *(f"hour_{h}" for h in HOURS),
    "log_queries_per_day",
    "log_distinct_domains",
)


def client_profiles(logs: DataFrame, tz: str = tu.DEFAULT_ZONE) -> DataFrame:
    """One row per client address: category shares, hour-of-day shares and volume."""
    lg = distinct_logs(logs.select("id", "timestamp", "domain", "client")).where(
        F.col("client").isNotNull()
    )
    lt = tu.local_time(F.col("timestamp"), tz)
    rows = lg.select(
        "client",
        F.coalesce(domain_category(clean_domain("domain")), F.lit("Other")).alias("_cat"),
        F.hour(lt).alias("_hour"),
        tu.local_date(lt).alias("_date"),
        "domain",
    )
    counts = {_cat_col(c): F.count_if(F.col("_cat") == c) for c in CATEGORIES}
    counts |= {f"hour_{h}": F.count_if(F.col("_hour") == h) for h in HOURS}
    p = rows.groupBy("client").agg(
        F.count(F.lit(1)).alias("num_queries"),
        F.size(F.collect_set("_date")).alias("_days"),
        F.count_distinct("domain").alias("_domains"),
        *[n.alias(c) for c, n in counts.items()],
    )
    return p.select(
        "client",
        "num_queries",
        *[(F.col(c) / F.col("num_queries")).alias(c) for c in counts],
        F.log10(1 + F.col("num_queries") / F.col("_days")).alias("log_queries_per_day"),
        F.log10(1 + F.col("_domains")).alias("log_distinct_domains"),
    )


def device_labels(devices: DataFrame) -> DataFrame:
    """One row per address whose device rows agree on one category (and one family, if any)."""
    d = devices.where(F.col("ip").isNotNull()).select(
        F.col("ip").alias("client"),
        "device_type",
        F.when(F.col("friendly_name").isNotNull(), device_group("friendly_name")).alias("family"),
    )
    g = d.groupBy("client").agg(
        F.count_distinct("device_type").alias("_types"),
        F.max("device_type").alias("device_type"),
        F.count_distinct("family").alias("_families"),
        F.max("family").alias("family"),
    )
    return g.select(
        "client",
        F.when(F.col("_types") == 1, F.col("device_type")).alias("device_type"),
        F.when(F.col("_families") == 1, F.col("family")).alias("family"),
    )


def _fit_predict(train: DataFrame, target: DataFrame, label: str, out: str) -> DataFrame:
    """Fit on rows with ``label`` set and predict ``out`` and ``out_probability`` for ``target``."""
    labelled = train.where(F.col(label).isNotNull())
    classes = labelled.select(label).distinct().count()
    if classes == 0:
        return target.withColumn(out, F.lit(None).cast("string")).withColumn(
            f"{out}_probability", F.lit(None).cast("double")
        )
    if classes == 1:
        only = labelled.select(label).first()[0]
        return target.withColumn(out, F.lit(only)).withColumn(f"{out}_probability", F.lit(1.0))
    indexer = StringIndexer(inputCol=label, outputCol="_label").fit(labelled)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_pred",
        probabilityCol="_prob",
        rawPredictionCol="_raw",
        family="multinomial",
        regParam=0.01,
        maxIter=100,
    )
    model = Pipeline(stages=[assembler, lr]).fit(indexer.transform(labelled))
    scored = model.transform(target.drop(label))
    scored = IndexToString(inputCol="_pred", outputCol=out, labels=indexer.labels).transform(scored)
    scored = scored.withColumn(f"{out}_probability", F.array_max(vector_to_array("_prob")))
    return scored.drop("_features", "_raw", "_prob", "_pred")


def infer_device_types(logs: DataFrame, devices: DataFrame, tz: str = tu.DEFAULT_ZONE) -> DataFrame:
    """Proposed category and family for every client address without a labelled device row."""
    # Both models read the profiles several times; the log is aggregated once.
    profiles = client_profiles(logs, tz).checkpoint()
    labels = device_labels(devices)
    known = profiles.join(labels, "client", "inner")
    unknown = profiles.join(
        labels.where(F.col("device_type").isNotNull()).select("client"), "client", "left_anti"
    )
    typed = _fit_predict(known, unknown, "device_type", "proposed_type")
    fam = _fit_predict(known, typed, "family", "proposed_family")
    return fam.select(
        "client",
        "num_queries",
        "proposed_type",
        "proposed_type_probability",
        "proposed_family",
        "proposed_family_probability",
    )
