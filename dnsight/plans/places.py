"""Jobs: name resolution, geolocation, destinations, map layers and shared places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsight.operators import domains, graph, lookup, places
from dnsight.plans import common
from dnsight.plans.domains import STORM_DEVICE


def _res(spark, data_dir):
    return common.table(spark, data_dir, "resolutions")


def _geo(spark, data_dir):
    return common.table(spark, data_dir, "geo_blocks")


def resolve_domains(spark: SparkSession, data_dir: str, on_missing: str = "safe") -> DataFrame:
    cleaned = domains.clean_domains(common.logs(spark, data_dir)).select("clean_domain").distinct()
    return lookup.resolve(cleaned, _res(spark, data_dir), "clean_domain", on_missing).select(
        "clean_domain", "target_ip"
    )


def geolocate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    addrs = (
        _res(spark, data_dir)
        .select(F.col("ip").alias("target_ip"))
        .where(F.col("target_ip").isNotNull())
        .distinct()
    )
    return lookup.geolocate(addrs, _geo(spark, data_dir), "target_ip")


def domain_locations(spark: SparkSession, data_dir: str, on_missing: str = "safe") -> DataFrame:
    stats = domains.domain_stats(common.view(spark, data_dir), STORM_DEVICE)
    return places.domain_locations(stats, _res(spark, data_dir), _geo(spark, data_dir), on_missing)


def domain_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.domain_markers(domain_locations(spark, data_dir, "safe"))


def _contacts(spark, data_dir):
    """The view with repeated ids: only distinct pairs of device and domain are taken from it."""
    return common.view(spark, data_dir, dedupe=False)


def _destinations(spark, data_dir):
    return places.device_destinations(
        _contacts(spark, data_dir), _res(spark, data_dir), _geo(spark, data_dir)
    )


def device_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _destinations(spark, data_dir)


def destination_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.destination_markers(_destinations(spark, data_dir))


def location_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.location_overlap(_destinations(spark, data_dir))


def location_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.location_overlap_counts(places.location_overlap(_destinations(spark, data_dir)))


def pairwise_location_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.pairwise_location_overlap(_destinations(spark, data_dir))


def destination_communities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return graph.place_communities(_destinations(spark, data_dir), out_dir=out_dir)


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.lookup_coverage(_contacts(spark, data_dir), _res(spark, data_dir), _geo(spark, data_dir))


def traffic_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each device's queries lead, and how many were blocked before."""
    return places.traffic_by_country(
        common.view(spark, data_dir), _res(spark, data_dir), _geo(spark, data_dir)
    )


def address_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.address_validation(
        common.logs(spark, data_dir), common.devices(spark, data_dir), _res(spark, data_dir)
    )
