"""Where devices connect: located domains, map layers and shared places.

Map layers are plain tables (coordinates, marker size, colour, popup
text) that any map front end can draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsight.functions.addresses import ipv4_number, is_ipv4
from dnsight.functions.domains import (
    CATEGORY_COLORS,
    DEVICE_RULES,
    GROUP_COLORS,
    clean_domain,
    first_match,
    lookup,
)
from dnsight.operators.domains import device_domains
from dnsight.operators.lookup import geolocate, resolve


def domain_locations(stats: DataFrame, resolutions: DataFrame, blocks: DataFrame, on_missing: str = "strict") -> DataFrame:
    """Each cleaned domain of ``domain_stats`` with its address and place; unlocated rows stay."""
    r = resolve(stats, resolutions, "clean_domain", on_missing)
    return geolocate(r, blocks, "target_ip").select(
        "clean_domain",
        "total_queries",
        "active_days",
        "category",
        "target_ip",
        "country",
        "city",
        "lat",
        "long",
    )


def domain_markers(locations: DataFrame, colors: dict = CATEGORY_COLORS) -> DataFrame:
    """One marker per located domain, sized 5-50 by volume and coloured by vendor."""
    located = locations.where(F.col("lat").isNotNull() & F.col("long").isNotNull())
    # Both bounds in one subquery, since each one runs the whole job again.
    bounds = located.agg(F.struct(F.min("total_queries").alias("lo"), F.max("total_queries").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    span = hi - lo
    size = F.when(span == 0, F.lit(5.0)).otherwise(
        F.lit(5.0) + F.try_divide(F.col("total_queries") - lo, span) * F.lit(45.0)
    )
    popup = F.concat(
        F.col("clean_domain"),
        F.lit("<br>"),
        F.col("category"),
        F.lit("<br>"),
        F.col("total_queries").cast("string"),
        F.lit(" queries"),
    )
    return located.select(
        "clean_domain",
        "lat",
        "long",
        size.cast("double").alias("marker_size"),
        lookup("category", colors, "gray").alias("color"),
        popup.alias("popup"),
    )


def device_destinations(
    v: DataFrame, resolutions: DataFrame, blocks: DataFrame, rules=DEVICE_RULES
) -> DataFrame:
    """Each distinct (device, raw domain) with cleaned domain, family, address and place.

    Pairs without an address or a latitude drop. Cleaning follows the
    de-duplication, so a device may keep several rows per cleaned domain.
    """
    pairs = device_domains(v).withColumns(
        {
            "clean_domain": clean_domain("domain"),
            "device_group": first_match("device", rules),
        }
    )
    r = resolve(pairs, resolutions, "clean_domain", "safe").where(F.col("target_ip").isNotNull())
    g = geolocate(r, blocks, "target_ip").where(F.col("lat").isNotNull())
    return g.select(
        "device",
        "domain",
        "clean_domain",
        "device_group",
        "target_ip",
        "country",
        "city",
        "lat",
        "long",
    )


def destination_markers(
    destinations: DataFrame, colors: dict = GROUP_COLORS, on_top: str = "3D-Printer"
) -> DataFrame:
    """Fixed-size markers coloured by family; the ``on_top`` family sorts last (drawn on top)."""
    popup = F.concat(F.col("clean_domain"), F.lit("<br>"), F.col("device_group"), F.lit("<br>"))
    return destinations.select(
        "device",
        "lat",
        "long",
        F.lit(5.0).alias("marker_size"),
        lookup("device_group", colors).alias("color"),
        popup.alias("popup"),
        F.when(F.col("device_group") == F.lit(on_top), 1).otherwise(0).cast("int").alias("draw_order"),
    ).orderBy("draw_order", "device", "lat", "long", "popup")


def location_overlap(
    destinations: DataFrame,
    a: str = "Echo Dot",
    b: str = "Echo Show",
    both_label: str = "Both Echo's",
) -> DataFrame:
    """One row per place of two devices, labelled a, b or both; a's country and city win."""
    d = destinations.where(F.col("device").isin([a, b]))
    is_a = F.col("device") == F.lit(a)
    order = F.struct(
        F.when(is_a, 0).otherwise(1),
        F.col("country").isNull(),
        F.col("country"),
        F.col("city").isNull(),
        F.col("city"),
    )
    g = d.groupBy("lat", "long").agg(
        F.max(is_a.cast("int")).alias("_a"),
        F.max((~is_a).cast("int")).alias("_b"),
        F.min_by(F.struct("country", "city"), order).alias("_place"),
    )
    label = (
        F.when((F.col("_a") == 1) & (F.col("_b") == 1), F.lit(both_label))
        .when(F.col("_a") == 1, F.lit(a))
        .otherwise(F.lit(b))
    )
    return g.select(
        label.alias("device"), "lat", "long", F.col("_place.country").alias("country"),
        F.col("_place.city").alias("city"),
    )


def location_overlap_counts(overlap: DataFrame) -> DataFrame:
    return overlap.groupBy("device").agg(F.count(F.lit(1)).alias("num_locations"))


# Devices of one place paired against the rest in one join task, at most.
PAIR_SPLIT = 2000


def device_places(destinations: DataFrame) -> DataFrame:
    """Distinct (device, lat, long) of named devices."""
    return destinations.where(F.col("device").isNotNull()).select("device", "lat", "long").distinct()


def pairwise_location_overlap(destinations: DataFrame, split: int = PAIR_SPLIT) -> DataFrame:
    """For every pair of devices sharing a place: shared places, each side's places, Jaccard.

    The self-join on place yields one row per (pair, shared place), which
    is counted per pair in the same stage before any shuffle. A place
    contacted by k devices yields k(k-1)/2 such rows, no more than the
    pairs it puts in the answer. So that one busy place does not fall on one task,
    the left side of a place with more than ``split`` devices is spread
    over ceil(k / split) salt buckets and the right side is copied to
    each bucket. Each join task then pairs at most ``split`` devices of a
    place with that place's others, and every pair is still counted once.
    """
    # The distinct (device, place) table feeds three branches; checkpointing
    # it to the shared folder computes the destinations once and keeps the
    # salted self-join's lineage short.
    p = device_places(destinations).checkpoint()
    sizes = p.groupBy("device").agg(F.count(F.lit(1)).alias("places"))
    per_place = p.groupBy(F.col("lat").alias("_lat"), F.col("long").alias("_long")).agg(
        F.count(F.lit(1)).alias("_k")
    )
    buckets = F.ceil(F.col("_k") / F.lit(int(split))).cast("int")
    tagged = p.join(
        per_place, F.col("lat").eqNullSafe(F.col("_lat")) & F.col("long").eqNullSafe(F.col("_long"))
    ).select("device", "lat", "long", buckets.alias("_buckets"))
    x = tagged.select(
        "device", "lat", "long", F.pmod(F.xxhash64("device"), F.col("_buckets")).alias("_salt")
    ).alias("x")
    y = tagged.select(
        "device", "lat", "long", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_salt")
    ).alias("y")
    pairs = x.join(
        y,
        (F.col("x.lat").eqNullSafe(F.col("y.lat")))
        & (F.col("x.long").eqNullSafe(F.col("y.long")))
        & (F.col("x._salt") == F.col("y._salt"))
        & (F.col("x.device") < F.col("y.device")),
        "inner",
    )
    shared = pairs.groupBy(
        F.col("x.device").alias("device_a"), F.col("y.device").alias("device_b")
    ).agg(F.count(F.lit(1)).alias("shared"))
    sa = sizes.select(F.col("device").alias("device_a"), F.col("places").alias("a_places"))
    sb = sizes.select(F.col("device").alias("device_b"), F.col("places").alias("b_places"))
    out = shared.join(sa, "device_a").join(sb, "device_b")
    return out.select(
        "device_a",
        "device_b",
        "shared",
        "a_places",
        "b_places",
        (F.col("shared") / (F.col("a_places") + F.col("b_places") - F.col("shared"))).alias(
            "jaccard"
        ),
    )


def lookup_coverage(v: DataFrame, resolutions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per device: distinct raw domains, cleaned domains, resolved ones and located ones."""
    pairs = device_domains(v).withColumn("clean_domain", clean_domain("domain"))
    r = resolve(pairs, resolutions, "clean_domain", "safe")
    g = geolocate(r, blocks, "target_ip")
    clean = F.col("clean_domain")
    return g.groupBy("device").agg(
        F.count_distinct("domain").alias("raw_domains"),
        F.count_distinct(clean).alias("clean_domains"),
        F.count_distinct(F.when(F.col("target_ip").isNotNull(), clean)).alias("resolved"),
        F.count_distinct(F.when(F.col("lat").isNotNull(), clean)).alias("located"),
    )


def address_validation(logs: DataFrame, devices: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Every distinct stored address per source column, checked as IPv4 with its number."""
    parts = [
        logs.select(F.lit("dns_logs.client").alias("source"), F.col("client").alias("address")),
        devices.select(F.lit("network_devices.ip").alias("source"), F.col("ip").alias("address")),
        resolutions.select(F.lit("resolutions.ip").alias("source"), F.col("ip").alias("address")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    u = u.where(F.col("address").isNotNull()).distinct()
    return u.select(
        "source",
        "address",
        is_ipv4("address").alias("is_ipv4"),
        ipv4_number("address").cast("long").alias("address_number"),
    )


def traffic_by_country(v: DataFrame, resolutions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per device and country: queries, those blocked, domains, share and first contact.

    Queries without a located domain belong to the NULL country. Rows are
    counted per (device, cleaned domain) before any name is resolved.
    """
    pairs = v.groupBy(
        F.col("friendly_name").alias("device"), clean_domain("domain").alias("clean_domain")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("query_result") == "blocked").alias("blocked"),
        F.min("date_time").alias("first"),
    )
    located = geolocate(resolve(pairs, resolutions, "clean_domain", "safe"), blocks, "target_ip")
    per = located.groupBy("device", "country").agg(
        F.sum("n").alias("num_queries"),
        F.sum("blocked").alias("blocked_queries"),
        F.count("clean_domain").alias("domains"),
        F.min("first").alias("first_seen"),
    )
    total = F.sum("num_queries").over(Window.partitionBy("device"))
    return per.select(
        "device",
        "country",
        "num_queries",
        "blocked_queries",
        "domains",
        (F.col("num_queries") / total).alias("share"),
        "first_seen",
    )
