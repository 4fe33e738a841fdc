"""Device register maintenance and store audits.

Parquet has no in-place update, so every change returns a new snapshot
that callers write to a path other than the one they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsight.functions.domains import ascii_lower
from dnsight.sources.schemas import DEVICE_CATEGORIES, NETWORK_DEVICES

DEVICE_COLUMNS = tuple(f.name for f in NETWORK_DEVICES.fields)


def label_devices(devices: DataFrame, labels: DataFrame) -> DataFrame:
    """Set ``friendly_name`` of every device row whose ``ip`` has a label; others keep theirs."""
    lab = labels.groupBy("ip").agg(F.max("friendly_name").alias("_label"))
    j = devices.join(lab.withColumnRenamed("ip", "_lip"), devices["ip"] == F.col("_lip"), "left")
    name = F.when(F.col("_lip").isNotNull(), F.col("_label")).otherwise(F.col("friendly_name"))
    return j.withColumn("friendly_name", name).select(*DEVICE_COLUMNS)


def classify_devices(devices: DataFrame, assignments: DataFrame) -> DataFrame:
    """Set ``device_type`` from numbered lists; for each ip the largest ``list_no`` wins."""
    win = assignments.groupBy("ip").agg(
        F.max_by(F.col("device_type"), F.col("list_no")).alias("_type")
    )
    j = devices.join(win.withColumnRenamed("ip", "_cip"), devices["ip"] == F.col("_cip"), "left")
    t = F.when(F.col("_cip").isNotNull(), F.col("_type")).otherwise(F.col("device_type"))
    return j.withColumn("device_type", t).select(*DEVICE_COLUMNS)


def observation_summary(observations: DataFrame) -> DataFrame:
    """Per (lower-case hwaddr, ip): first and last sighting and the latest non-NULL name.

    Every field merges associatively, so summaries of separate batches
    combine into the summary of all sightings.
    """
    o = observations.select(ascii_lower("hwaddr").alias("hwaddr"), "ip", "name", "seen_at")
    return o.groupBy("hwaddr", "ip").agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.max(F.when(F.col("name").isNotNull(), F.struct("seen_at", "name"))).alias("_named"),
    ).select(
        "hwaddr",
        "ip",
        "first_seen",
        "last_seen",
        F.col("_named.name").alias("latest_name"),
        F.col("_named.seen_at").alias("named_at"),
    )


def merge_summaries(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two observation summaries into one."""
    u = a.unionByName(b)
    return u.groupBy("hwaddr", "ip").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max(F.when(F.col("latest_name").isNotNull(), F.struct("named_at", "latest_name"))).alias(
            "_named"
        ),
    ).select(
        "hwaddr",
        "ip",
        "first_seen",
        "last_seen",
        F.col("_named.latest_name").alias("latest_name"),
        F.col("_named.named_at").alias("named_at"),
    )


def upsert_devices(devices: DataFrame, summary: DataFrame) -> DataFrame:
    """Merge an observation summary into the register.

    Existing rows (hwaddr matched ignoring ASCII case, ip exactly) keep
    their id, addresses, hand labels and category, fill a NULL name with
    the latest observed one and take the latest ``last_seen``. Unmatched
    pairs become new rows numbered after the largest id, in order of first
    sighting, then hwaddr, then ip.
    """
    dev = devices.withColumn("_hw", ascii_lower("hwaddr"))
    s = summary.withColumnRenamed("hwaddr", "_hw").withColumnRenamed("ip", "_ip")
    j = dev.join(s, (dev["_hw"] == s["_hw"]) & (dev["ip"] == s["_ip"]), "left")
    existing = j.select(
        dev["id"],
        dev["hwaddr"],
        dev["ip"],
        F.coalesce(dev["name"], s["latest_name"]).alias("name"),
        dev["friendly_name"],
        F.greatest(dev["last_seen"], s["last_seen"]).alias("last_seen"),
        dev["device_type"],
    )
    keys = dev.select("_hw", F.col("ip").alias("_ip")).where(
        F.col("_hw").isNotNull() & F.col("_ip").isNotNull()
    )
    fresh = s.join(keys, ["_hw", "_ip"], "left_anti")
    base = devices.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    numbered = sequence_numbers(fresh, ["first_seen", "_hw", "_ip"], "_seq")
    new_rows = numbered.select(
        (F.col("_seq") + base).cast("long").alias("id"),
        F.col("_hw").alias("hwaddr"),
        F.col("_ip").alias("ip"),
        F.col("latest_name").alias("name"),
        F.lit(None).cast("string").alias("friendly_name"),
        F.col("last_seen"),
        F.lit(None).cast("string").alias("device_type"),
    )
    return existing.unionByName(new_rows)


def sequence_numbers(df: DataFrame, order_cols, name: str = "seq") -> DataFrame:
    """Number rows 1, 2, ... in a total order without moving them to one task.

    Rows are range-partitioned and sorted, each partition numbers its rows
    locally, and the partition offsets come from a table with one row per
    partition.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    local = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    local = local.withColumn(
        "_pos", F.col("_pos") - F.call_function("shiftleft", F.col("_part").cast("long"), F.lit(33))
    )
    checkpointed = local.checkpoint(eager=True)
    counts = checkpointed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the offset window runs over partition counts, not rows.
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = checkpointed.join(F.broadcast(offsets.select("_part", "_off")), "_part")
    return out.withColumn(name, F.col("_off") + F.col("_pos") + 1).drop("_part", "_pos", "_off")


def _violations(rule: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), F.col("v").cast("long").alias("violations"))


def _repeated(df: DataFrame, cols) -> DataFrame:
    present = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        present = present & F.col(c).isNotNull()
    keyed = df.where(present)
    rep = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return rep.agg(F.count(F.lit(1)).alias("v"))


def audit_constraints(logs: DataFrame, status: DataFrame, devices: DataFrame) -> DataFrame:
    """Count violations of the store's key, reference, uniqueness and category rules.

    Repeated-key rules count distinct key values; NULL passes every rule
    except the NULL-id rules.
    """
    ids = status.select("status_id").where(F.col("status_id").isNotNull()).distinct()
    unknown = F.col("status").isNotNull() & F.col("status_id").isNull()
    # The logs are read once: all their rules are counted by id first.
    by_id = (
        logs.join(F.broadcast(ids), logs["status"] == ids["status_id"], "left")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(unknown).alias("unknown"))
    )
    found = {
        "logs_id_null": F.sum(F.when(F.col("id").isNull(), F.col("n"))),
        "logs_id_repeated": F.count_if(F.col("id").isNotNull() & (F.col("n") > 1)),
        "logs_status_unknown": F.sum("unknown"),
    }
    counts = by_id.agg(*(F.coalesce(count, F.lit(0)).alias(rule) for rule, count in found.items()))
    rules = [
        counts.unpivot([], list(found), "rule", "violations"),
        _violations("status_id_null", status.agg(F.count_if(F.col("status_id").isNull()).alias("v"))),
        _violations("status_id_repeated", _repeated(status, ["status_id"])),
        _violations("devices_id_null", devices.agg(F.count_if(F.col("id").isNull()).alias("v"))),
        _violations("devices_id_repeated", _repeated(devices, ["id"])),
        _violations("devices_pair_repeated", _repeated(devices, ["hwaddr", "ip"])),
        _violations(
            "devices_type_invalid",
            devices.agg(
                F.count_if(
                    F.col("device_type").isNotNull()
                    & ~F.col("device_type").isin(list(DEVICE_CATEGORIES))
                ).alias("v")
            ),
        ),
        _violations("devices_ip_repeated", _repeated(devices, ["ip"])),
    ]
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out


def quarantine_split(logs: DataFrame, status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split logs into accepted rows (repeats included) and rejected rows with a reason."""
    ids = F.broadcast(
        status.select(F.col("status_id").alias("_sid")).where(F.col("_sid").isNotNull()).distinct()
    )
    j = logs.join(ids, logs["status"] == ids["_sid"], "left")
    reason = (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("status").isNotNull() & F.col("_sid").isNull(), F.lit("unknown_status"))
    )
    tagged = j.withColumn("reason", reason).drop("_sid")
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull()).distinct()
    return accepted, rejected


def check_register(devices: DataFrame) -> DataFrame:
    """``devices`` unchanged; fails if an id or (hwaddr, ip) repeats or a category is unknown."""
    found = {
        "repeated ids": _repeated(devices, ["id"]).first()[0],
        "repeated (hwaddr, ip) pairs": _repeated(devices, ["hwaddr", "ip"]).first()[0],
        "unknown categories": devices.where(~F.col("device_type").isin(list(DEVICE_CATEGORIES))).count(),
    }
    if any(found.values()):
        raise ValueError(f"device register: {found}")
    return devices
