"""Jobs: which device is behind an address, and which services devices wait for in vain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsight.operators import identity, services
from dnsight.plans import common


def identify_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unnamed client, the named device whose domains are most like its own."""
    return identity.identify_clients(common.logs(spark, data_dir), common.devices(spark, data_dir))


def attributed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every query with the device last seen at its address by then."""
    observations = common.table(spark, data_dir, "device_observations")
    return identity.attributed_queries(common.logs(spark, data_dir), observations, common.devices(spark, data_dir))


def dead_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that no longer exist, with the clients that keep asking for them."""
    return services.dead_services(common.logs(spark, data_dir), common.status(spark, data_dir))


# Reference SQL (DuckDB). ``clean`` is the cut before the first local label, in lower case.
_CLEAN = (
    r"translate(regexp_replace(domain, '(?s)\.(lan|wlan0|\#)(\..*)?\z', ''),"
    " 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

IDENTIFY_CLIENTS_SQL = f"""
WITH asked AS (
    SELECT DISTINCT client, {_CLEAN} AS domain FROM dns_logs WHERE client IS NOT NULL AND domain IS NOT NULL
),
named AS (SELECT DISTINCT ON (ip) * FROM network_devices WHERE friendly_name IS NOT NULL ORDER BY ip, id),
sizes AS (SELECT client, count(*) AS size FROM asked GROUP BY client),
pairs AS (
    SELECT a.client, b.client AS match_client, count(*) AS shared
    FROM asked a JOIN asked b USING (domain)
    WHERE a.client NOT IN (SELECT ip FROM named) AND b.client IN (SELECT ip FROM named)
    GROUP BY ALL
),
best AS (
    SELECT DISTINCT ON (p.client) p.*, shared / (s.size + m.size - shared) AS similarity
    FROM pairs p JOIN sizes s ON p.client = s.client JOIN sizes m ON match_client = m.client
    ORDER BY p.client, similarity DESC, shared DESC, match_client
)
SELECT s.client, s.size AS num_domains, match_client, n.friendly_name AS match_name, n.device_type AS match_type,
       coalesce(shared, 0) AS shared_domains, coalesce(similarity, 0) AS similarity
FROM sizes s LEFT JOIN best USING (client) LEFT JOIN named n ON match_client = n.ip
WHERE s.client NOT IN (SELECT ip FROM named)"""

ATTRIBUTED_QUERIES_SQL = """
WITH seen AS (
    SELECT ip, seen_at, max(lower(hwaddr)) AS hwaddr FROM device_observations GROUP BY ip, seen_at
),
register AS (
    SELECT DISTINCT ON (lower(hwaddr), ip) lower(hwaddr) AS hwaddr, ip, friendly_name, device_type
    FROM network_devices ORDER BY lower(hwaddr), ip, id
),
queries AS (SELECT DISTINCT ON (id) *, epoch_ms("timestamp" * 1000) AS utc FROM dns_logs)
SELECT q.id, CAST(timezone('America/Chicago', to_timestamp(q."timestamp")) AS TIMESTAMP) AS date_time,
       q.client, q.domain, s.hwaddr, s.seen_at, r.friendly_name, r.device_type
FROM queries q ASOF LEFT JOIN seen s ON q.client = s.ip AND q.utc >= s.seen_at
LEFT JOIN register r ON s.hwaddr = r.hwaddr AND s.ip = r.ip"""

DEAD_SERVICES_SQL = f"""
WITH rows_ AS (
    SELECT DISTINCT ON (id) client, "timestamp" AS t, reply_type, regexp_replace({_CLEAN}, '\\.\\z', '') AS name,
           reply_type IS NOT NULL AND status NOT IN (SELECT status_id FROM status_codes WHERE result = 'blocked')
           IS NOT FALSE AS replied
    FROM dns_logs WHERE client IS NOT NULL AND domain IS NOT NULL
),
answers AS (SELECT name, max(t) FILTER (replied AND reply_type <> 2) AS last FROM rows_ GROUP BY name),
dead AS (
    SELECT name, last, min(t) AS since FROM rows_ JOIN answers USING (name)
    WHERE replied AND reply_type = 2 AND (last IS NULL OR t > last) GROUP BY name, last
)
SELECT client, name, CAST(timezone('America/Chicago', to_timestamp(last)) AS TIMESTAMP) AS last_answer,
       CAST(timezone('America/Chicago', to_timestamp(since)) AS TIMESTAMP) AS dead_since, count(*) AS num_queries
FROM rows_ JOIN dead USING (name) WHERE t >= since
GROUP BY client, name, last, since HAVING count(*) >= 100"""
