"""Reference SQL (DuckDB dialect) stating what the exact jobs return.

The tables are expected as views named ``flights``, ``airlines``, ``airports``,
``flight_schedule`` and ``aircraft_legs``. The SQL is an independent statement of each result,
used by the tests to check the Spark jobs; it is built once, at import, from
the declared schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

from tarmac.operators.conditions import CONDITION_COLUMNS, MIN_SHARE
from tarmac.operators.enrich import AIRPORT_DETAILS
from tarmac.schemas import (
    AIRLINES_SCHEMA,
    AIRPORTS_SCHEMA,
    CAUSE_COLUMNS,
    CLUSTER_FEATURES,
    EDA_ONLY_COLUMNS,
    FLIGHTS_SCHEMA,
    MODEL_FEATURES,
)


def _is_double(schema: T.StructType, name: str) -> bool:
    return isinstance(schema[name].dataType, T.DoubleType)


def _normalized(table: str, schema: T.StructType) -> str:
    cols = [
        f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}" if _is_double(schema, f.name) else f.name
        for f in schema.fields
    ]
    return f"SELECT {', '.join(cols)} FROM {table}"


def _minutes(col: str) -> str:
    t = f"(CASE WHEN TRY_CAST({col} AS BIGINT) = 2400 THEN 0 ELSE TRY_CAST({col} AS BIGINT) END)"
    h = f"floor({t} / 100.0)"
    m = f"({t} - 100 * {h})"
    return f"CASE WHEN {h} >= 0 AND {h} <= 23 AND {m} <= 59 THEN CAST({h} * 60 + {m} AS DOUBLE) END"


_PERIOD = (
    "CASE WHEN SCHEDULED_DEPARTURE_MINUTES IS NULL THEN 'desconhecido' "
    "WHEN trunc(SCHEDULED_DEPARTURE_MINUTES) >= 0 AND trunc(SCHEDULED_DEPARTURE_MINUTES) < 360 THEN 'madrugada' "
    "WHEN trunc(SCHEDULED_DEPARTURE_MINUTES) >= 360 AND trunc(SCHEDULED_DEPARTURE_MINUTES) < 720 THEN 'manha' "
    "WHEN trunc(SCHEDULED_DEPARTURE_MINUTES) >= 720 AND trunc(SCHEDULED_DEPARTURE_MINUTES) < 1080 THEN 'tarde' "
    "ELSE 'noite' END"
)
_DISTANCE = "CASE WHEN DISTANCE IS NULL THEN NULL WHEN DISTANCE <= 500 THEN 'curta' WHEN DISTANCE <= 1500 THEN 'media' ELSE 'longa' END"
_FLIGHT_COLS = [f.name for f in FLIGHTS_SCHEMA.fields]
_ENRICH_COLS = _FLIGHT_COLS + ["AIRLINE_NAME"] + [f"{r}_{n}" for r in ("ORIGIN", "DESTINATION") for _, n in AIRPORT_DETAILS]
_DERIVED = ["ROUTE", "SCHEDULED_DEPARTURE_MINUTES", "SCHEDULED_ARRIVAL_MINUTES", "DEPARTURE_PERIOD", "DISTANCE_CATEGORY", "IS_DELAYED"]
_MODEL_COLS = _ENRICH_COLS + _DERIVED + ["IS_BUSY_ROUTE"]


def _row_features(src: str) -> str:
    return (
        f"SELECT *, {_PERIOD} AS DEPARTURE_PERIOD, {_DISTANCE} AS DISTANCE_CATEGORY, "
        "CASE WHEN ARRIVAL_DELAY > 15 THEN 1 ELSE 0 END AS IS_DELAYED FROM ("
        f"SELECT *, ORIGIN_AIRPORT || '-' || DESTINATION_AIRPORT AS ROUTE, "
        f"{_minutes('SCHEDULED_DEPARTURE')} AS SCHEDULED_DEPARTURE_MINUTES, "
        f"{_minutes('SCHEDULED_ARRIVAL')} AS SCHEDULED_ARRIVAL_MINUTES FROM {src})"
    )


_origin = ", ".join(f"o.{s} AS ORIGIN_{d}" for s, d in AIRPORT_DETAILS)
_dest = ", ".join(f"d.{s} AS DESTINATION_{d}" for s, d in AIRPORT_DETAILS)
_complete = " AND ".join(f"{c} IS NOT NULL" for c in MODEL_FEATURES + ["IS_DELAYED"])

# Common steps: normalised tables, enrichment, completed rows, features, busy routes, modeling rows.
BASE_CTES = f"""WITH fl AS ({_normalized('flights', FLIGHTS_SCHEMA)}),
al AS ({_normalized('airlines', AIRLINES_SCHEMA)}),
ap AS ({_normalized('airports', AIRPORTS_SCHEMA)}),
enriched AS (
  SELECT f.*, a.AIRLINE AS AIRLINE_NAME, {_origin}, {_dest}
  FROM fl f
  LEFT JOIN al a ON f.AIRLINE IS NOT DISTINCT FROM a.IATA_CODE
  LEFT JOIN ap o ON f.ORIGIN_AIRPORT IS NOT DISTINCT FROM o.IATA_CODE
  LEFT JOIN ap d ON f.DESTINATION_AIRPORT IS NOT DISTINCT FROM d.IATA_CODE
),
completed AS (SELECT * FROM enriched WHERE coalesce(CANCELLED, 0) = 0 AND coalesce(DIVERTED, 0) = 0 AND ARRIVAL_DELAY IS NOT NULL),
featured AS ({_row_features('completed')}),
route_counts AS (SELECT ROUTE, count(*) AS flights FROM featured WHERE ROUTE IS NOT NULL GROUP BY ROUTE),
cutoff AS (SELECT coalesce(quantile_cont(flights, 0.75), 0) AS cutoff FROM route_counts),
flagged AS (
  SELECT featured.*, CASE WHEN rc.flights >= (SELECT cutoff FROM cutoff) THEN 'sim' ELSE 'nao' END AS IS_BUSY_ROUTE
  FROM featured LEFT JOIN route_counts rc ON featured.ROUTE = rc.ROUTE
),
modeling AS (SELECT {', '.join(_MODEL_COLS)} FROM flagged WHERE {_complete})
"""

_BASE_MEASURES = "count(*) AS flights, avg(ARRIVAL_DELAY) AS avg_arrival_delay, avg(IS_DELAYED) AS delayed_rate"


def _airline_summary(min_flights: int = 1000) -> str:
    return (
        f"SELECT AIRLINE, {_BASE_MEASURES} FROM modeling WHERE AIRLINE IS NOT NULL GROUP BY AIRLINE HAVING count(*) >= {min_flights}"
    )


def _ranked(select: str, order: str, extra: str = "") -> str:
    return f"SELECT *{extra}, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank FROM ({select})"


def _pct(col: str) -> str:
    return f"((rank() OVER (ORDER BY {col}) + (count(*) OVER (PARTITION BY {col}) - 1) / 2.0) / count(*) OVER ())"


def _criticality(min_flights: int = 1000) -> str:
    agg = (
        f"SELECT ORIGIN_AIRPORT, {_BASE_MEASURES}, count(DISTINCT DESTINATION_AIRPORT) AS destinations "
        f"FROM modeling WHERE ORIGIN_AIRPORT IS NOT NULL GROUP BY ORIGIN_AIRPORT HAVING count(*) >= {min_flights}"
    )
    scored = f"SELECT *, {_pct('flights')} * {_pct('delayed_rate')} AS criticality_score FROM ({agg})"
    return _ranked(scored, "criticality_score DESC, ORIGIN_AIRPORT")


def _routes(min_flights: int = 1000) -> str:
    agg = (
        f"SELECT ROUTE, {_BASE_MEASURES}, avg(DISTANCE) AS avg_distance FROM modeling "
        f"WHERE ROUTE IS NOT NULL GROUP BY ROUTE HAVING count(*) >= {min_flights}"
    )
    return _ranked(agg, "delayed_rate DESC, ROUTE")


def _profile_rows(table: str, schema: T.StructType, src: str) -> str:
    parts = []
    for i, f in enumerate(schema.fields):
        dtype = f.dataType.simpleString()
        missing = f"count(*) FILTER (WHERE {f.name} IS NULL)"
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS \"column\", {i} AS position, '{dtype}' AS dtype, "
            f"{missing} AS missing, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even({missing} * 100.0 / count(*) * 1000, 0) / 1000 END AS missing_pct, "
            f"count(DISTINCT {f.name}) AS unique_values FROM {src}"
        )
    return " UNION ALL ".join(parts)


_COLUMN_PROFILE = BASE_CTES + "SELECT * FROM (" + " UNION ALL ".join(
    _profile_rows(t, s, src) for t, s, src in (("airlines", AIRLINES_SCHEMA, "al"), ("airports", AIRPORTS_SCHEMA, "ap"), ("flights", FLIGHTS_SCHEMA, "fl"))
) + ")"


def _dup(src: str, name: str) -> str:
    return f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {src}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {src})) AS duplicate_rows"


_DUPS = BASE_CTES + " UNION ALL ".join(_dup(s, n) for s, n in (("al", "airlines"), ("ap", "airports"), ("fl", "flights")))

_DESCRIBE = BASE_CTES + """, v AS (SELECT ARRIVAL_DELAY AS v FROM fl WHERE ARRIVAL_DELAY IS NOT NULL),
s AS (SELECT count(*)::DOUBLE AS c, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS mn,
  quantile_cont(v, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS q, max(v) AS mx FROM v)
SELECT * FROM (
  SELECT 'count' AS statistic, 0 AS position, c AS value FROM s UNION ALL
  SELECT 'mean', 1, mean FROM s UNION ALL SELECT 'std', 2, std FROM s UNION ALL SELECT 'min', 3, mn FROM s UNION ALL
  SELECT '1%', 4, q[1] FROM s UNION ALL SELECT '5%', 5, q[2] FROM s UNION ALL SELECT '25%', 6, q[3] FROM s UNION ALL
  SELECT '50%', 7, q[4] FROM s UNION ALL SELECT '75%', 8, q[5] FROM s UNION ALL SELECT '95%', 9, q[6] FROM s UNION ALL
  SELECT '99%', 10, q[7] FROM s UNION ALL SELECT 'max', 11, mx FROM s)"""


def _missing_strategy() -> str:
    schema_types = {f.name: f.dataType for f in FLIGHTS_SCHEMA.fields}
    for _, n in AIRPORT_DETAILS:
        for r in ("ORIGIN", "DESTINATION"):
            schema_types[f"{r}_{n}"] = T.DoubleType() if n in ("LATITUDE", "LONGITUDE") else T.StringType()
    schema_types["AIRLINE_NAME"] = T.StringType()
    parts = []
    for c in _ENRICH_COLS:
        strategy = "eda_only" if c in EDA_ONLY_COLUMNS else "target" if c == "ARRIVAL_DELAY" else "impute_or_drop"
        parts.append(f"SELECT '{c}' AS \"column\", avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS missing_pct, '{strategy}' AS strategy FROM enriched")
    return BASE_CTES + "SELECT *, CAST(row_number() OVER (ORDER BY missing_pct DESC, \"column\") AS INTEGER) AS rank FROM (" + " UNION ALL ".join(parts) + ")"


def _validate() -> str:
    parts = []
    for src, name in (("al", "airlines"), ("ap", "airports"), ("fl", "flights")):
        flags = "avg(CANCELLED)::DOUBLE, avg(DIVERTED)::DOUBLE" if name == "flights" else "NULL::DOUBLE, NULL::DOUBLE"
        cols = len({"al": AIRLINES_SCHEMA, "ap": AIRPORTS_SCHEMA, "fl": FLIGHTS_SCHEMA}[src].fields)
        parts.append(
            f"SELECT '{name}' AS table_name, count(*) AS rows, {cols} AS columns, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {src})) AS duplicate_rows, {flags} FROM {src}"
        )
    return BASE_CTES + "SELECT table_name, rows, columns, duplicate_rows, col5 AS cancelled_rate, col6 AS diverted_rate FROM (" + \
        " UNION ALL ".join(p.replace(", avg(CANCELLED)::DOUBLE, avg(DIVERTED)::DOUBLE", ", avg(CANCELLED)::DOUBLE AS col5, avg(DIVERTED)::DOUBLE AS col6").replace(", NULL::DOUBLE, NULL::DOUBLE", ", NULL::DOUBLE AS col5, NULL::DOUBLE AS col6") for p in parts) + ")"


_HIST = BASE_CTES + """, v AS (SELECT greatest(least(ARRIVAL_DELAY, 240.0), -60.0) AS v FROM modeling WHERE ARRIVAL_DELAY IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi, count(*) AS n FROM v),
e AS (SELECT CAST(b.range AS INTEGER) AS bin, r.lo + b.range * ((r.hi - r.lo) / 80) AS bin_lo,
             r.lo + (b.range + 1) * ((r.hi - r.lo) / 80) AS bin_hi, r.hi AS hi FROM range(80) b, r WHERE r.n > 0)
SELECT bin, bin_lo, bin_hi, (SELECT count(*) FROM v WHERE v.v >= e.bin_lo AND (v.v < e.bin_hi OR (e.bin = 79 AND v.v >= e.hi))) AS flights
FROM e ORDER BY bin"""

_DENSITY = BASE_CTES + """, v AS (SELECT greatest(least(ARRIVAL_DELAY, 240.0), -60.0) AS v FROM modeling WHERE ARRIVAL_DELAY IS NOT NULL),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS sd FROM v),
g AS (SELECT CAST(p.range AS INTEGER) AS point, s.lo + p.range * ((s.hi - s.lo) / 199) AS x, s.sd * pow(s.n, -0.2) AS h, s.n AS n, s.lo AS lo, s.hi AS hi
      FROM range(200) p, s WHERE s.n >= 2 AND s.sd > 0)
SELECT point, x, sum(exp(-((x - v.v) * (x - v.v)) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density,
       sum(exp(-((x - v.v) * (x - v.v)) / (2 * h * h))) / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 80 AS scaled
FROM g, v GROUP BY point, x, h, n, lo, hi ORDER BY point"""

_STAND_IN = "stand_in AS (SELECT IS_DELAYED AS label, SCHEDULED_DEPARTURE_MINUTES / 1440.0 AS score, CASE WHEN SCHEDULED_DEPARTURE_MINUTES / 1440.0 >= 0.5 THEN 1 ELSE 0 END AS prediction FROM modeling)"

_METRICS = BASE_CTES + ", " + _STAND_IN + """, c AS (SELECT
  count(*) FILTER (WHERE prediction = 1 AND label = 1)::DOUBLE AS tp, count(*) FILTER (WHERE prediction = 1 AND label = 0)::DOUBLE AS fp,
  count(*) FILTER (WHERE prediction = 0 AND label = 1)::DOUBLE AS fn, count(*) FILTER (WHERE prediction = 0 AND label = 0)::DOUBLE AS tn FROM stand_in),
m AS (SELECT CASE WHEN tp + fp + fn + tn = 0 THEN 0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT accuracy, precision, recall, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m"""

_AUC = BASE_CTES + ", " + _STAND_IN + """, pos AS (SELECT score FROM stand_in WHERE label = 1 AND score IS NOT NULL),
neg AS (SELECT score FROM stand_in WHERE label = 0 AND score IS NOT NULL)
SELECT CASE WHEN (SELECT count(*) FROM pos) = 0 OR (SELECT count(*) FROM neg) = 0 THEN NULL ELSE
  (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) FROM pos p, neg n)
  / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS roc_auc"""

_CONFUSION = BASE_CTES + ", " + _STAND_IN + """, cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(a, p))
SELECT CASE a WHEN 0 THEN 'no prazo' ELSE 'atrasado' END AS actual, CASE p WHEN 0 THEN 'no prazo' ELSE 'atrasado' END AS predicted,
  (SELECT count(*) FROM stand_in s WHERE s.label = a AND s.prediction = p) AS flights FROM cells ORDER BY a, p"""

_ROC = BASE_CTES + ", " + _STAND_IN + """, sc AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM stand_in WHERE score IS NOT NULL GROUP BY score),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM sc),
cum AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn,
  row_number() OVER (ORDER BY score DESC) AS step FROM sc)
SELECT * FROM (SELECT 0 AS step, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM tot WHERE P > 0 AND N > 0
UNION ALL SELECT step, score, cn / N, cp / P FROM cum, tot WHERE P > 0 AND N > 0) ORDER BY step"""

_AIRPORT_FEATURES = """features AS (
  SELECT ORIGIN_AIRPORT, count(*) AS total_flights, coalesce(avg(ARRIVAL_DELAY), 0) AS avg_arrival_delay,
    coalesce(avg(IS_DELAYED), 0) AS delayed_rate, coalesce(avg(DISTANCE), 0) AS avg_distance,
    coalesce(avg(CANCELLED)::DOUBLE, 0) AS cancelled_rate, count(DISTINCT DESTINATION_AIRPORT) AS destinations_served,
    coalesce(avg(IS_DELAYED) FILTER (WHERE DEPARTURE_PERIOD = 'manha'), 0) AS morning_delay_rate,
    coalesce(avg(IS_DELAYED) FILTER (WHERE DEPARTURE_PERIOD = 'tarde'), 0) AS afternoon_delay_rate,
    coalesce(avg(IS_DELAYED) FILTER (WHERE DEPARTURE_PERIOD = 'noite'), 0) AS night_delay_rate,
    coalesce(avg(IS_DELAYED) FILTER (WHERE DEPARTURE_PERIOD = 'madrugada'), 0) AS madrugada
  FROM modeling WHERE ORIGIN_AIRPORT IS NOT NULL GROUP BY ORIGIN_AIRPORT)"""

_ZCOLS = ", ".join(
    f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS z_{c}"
    for c in CLUSTER_FEATURES
)
_ZSCORES = f"zscores AS (SELECT ORIGIN_AIRPORT, {_ZCOLS} FROM features)"
_STAND_IN_LABELS = "labels AS (SELECT ORIGIN_AIRPORT, CAST((row_number() OVER (ORDER BY ORIGIN_AIRPORT) - 1) % 3 AS INTEGER) AS cluster FROM features)"
_SQDIST = " + ".join(f"(a.z_{c} - b.z_{c}) * (a.z_{c} - b.z_{c})" for c in CLUSTER_FEATURES)

_SILHOUETTE = BASE_CTES + f", {_AIRPORT_FEATURES}, {_ZSCORES}, {_STAND_IN_LABELS}" + f""",
p AS (SELECT * FROM zscores JOIN labels USING (ORIGIN_AIRPORT)),
sizes AS (SELECT cluster, count(*) AS size FROM p GROUP BY cluster),
d AS (SELECT a.ORIGIN_AIRPORT AS i, a.cluster AS own, b.cluster AS other, sqrt({_SQDIST}) AS dist
      FROM p a JOIN p b ON a.ORIGIN_AIRPORT <> b.ORIGIN_AIRPORT),
sums AS (SELECT i, own, other, sum(dist) AS total FROM d GROUP BY i, own, other),
per AS (SELECT p.ORIGIN_AIRPORT AS i, s.size AS own_size,
   (SELECT total FROM sums WHERE sums.i = p.ORIGIN_AIRPORT AND other = p.cluster) / nullif(s.size - 1, 0) AS a,
   (SELECT min(total / z.size) FROM sums JOIN sizes z ON z.cluster = sums.other WHERE sums.i = p.ORIGIN_AIRPORT AND other <> p.cluster) AS b
   FROM p JOIN sizes s ON s.cluster = p.cluster)
SELECT CASE WHEN (SELECT count(*) FROM sizes) < 2 OR (SELECT count(*) FROM sizes) > (SELECT count(*) FROM p) - 1 THEN NULL ELSE
  avg(CASE WHEN own_size <= 1 THEN 0.0 WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette FROM per"""

_PROFILES = BASE_CTES + f", {_AIRPORT_FEATURES}, {_STAND_IN_LABELS} SELECT cluster, " + ", ".join(
    f"round_even(avg({c}) * 1000, 0) / 1000 AS {c}" for c in CLUSTER_FEATURES
) + " FROM features JOIN labels USING (ORIGIN_AIRPORT) GROUP BY cluster ORDER BY cluster"

_AGGREGATES = BASE_CTES + """SELECT ORIGIN_AIRPORT, count(*) AS total_flights, avg(ARRIVAL_DELAY) AS avg_arrival_delay,
  avg(CASE WHEN ARRIVAL_DELAY > 15 THEN 1 ELSE 0 END) AS delayed_rate, avg(DISTANCE) AS avg_distance,
  avg(CANCELLED)::DOUBLE AS cancelled_rate, count(DISTINCT DESTINATION_AIRPORT) AS destinations_served
FROM enriched WHERE ORIGIN_AIRPORT IS NOT NULL GROUP BY ORIGIN_AIRPORT"""

_PIVOT = BASE_CTES + """SELECT ORIGIN_AIRPORT,
  avg(IS_DELAYED) FILTER (WHERE DEPARTURE_PERIOD = 'madrugada') AS madrugada,
  avg(IS_DELAYED) FILTER (WHERE DEPARTURE_PERIOD = 'manha') AS morning_delay_rate,
  avg(IS_DELAYED) FILTER (WHERE DEPARTURE_PERIOD = 'tarde') AS afternoon_delay_rate,
  avg(IS_DELAYED) FILTER (WHERE DEPARTURE_PERIOD = 'noite') AS night_delay_rate
FROM modeling WHERE ORIGIN_AIRPORT IS NOT NULL GROUP BY ORIGIN_AIRPORT"""

_flight_features = _row_features("fl")
_SCHEDULE = BASE_CTES + f""", hist AS ({_row_features('(SELECT * FROM fl WHERE coalesce(CANCELLED, 0) = 0 AND coalesce(DIVERTED, 0) = 0 AND ARRIVAL_DELAY IS NOT NULL)')}),
hc AS (SELECT ROUTE, count(*) AS flights FROM hist WHERE ROUTE IS NOT NULL GROUP BY ROUTE),
hcut AS (SELECT coalesce(quantile_cont(flights, 0.75), 0) AS cutoff FROM hc),
sched AS (SELECT *, NULL::DOUBLE AS ARRIVAL_DELAY FROM flight_schedule),
sf AS ({_row_features('sched')})
SELECT SCHEDULE_ID, sf.ROUTE, SCHEDULED_DEPARTURE_MINUTES, SCHEDULED_ARRIVAL_MINUTES, DEPARTURE_PERIOD, DISTANCE_CATEGORY,
  CASE WHEN hc.flights >= (SELECT cutoff FROM hcut) THEN 'sim' ELSE 'nao' END AS IS_BUSY_ROUTE
FROM sf LEFT JOIN hc ON sf.ROUTE = hc.ROUTE"""

_COMPLETED_FLIGHTS = BASE_CTES + "SELECT * FROM fl WHERE coalesce(CANCELLED, 0) = 0 AND coalesce(DIVERTED, 0) = 0 AND ARRIVAL_DELAY IS NOT NULL"
_FLIGHT_ROUTE_COUNTS = f"""fc AS ({_row_features('(SELECT * FROM fl WHERE coalesce(CANCELLED, 0) = 0 AND coalesce(DIVERTED, 0) = 0 AND ARRIVAL_DELAY IS NOT NULL)')}),
frc AS (SELECT ROUTE, count(*) AS flights FROM fc WHERE ROUTE IS NOT NULL GROUP BY ROUTE),
fcut AS (SELECT coalesce(quantile_cont(flights, 0.75), 0) AS cutoff FROM frc)"""

_MODELING_FEATURE_COLS = _FLIGHT_COLS + _DERIVED + ["IS_BUSY_ROUTE"]

_LAST_DELAY = """
WITH legs AS (
    SELECT LEG_ID, ORIGIN_AIRPORT, DEPARTURE_UTC, (epoch_us(DEPARTURE_UTC) - epoch_us(SCHEDULED_DEPARTURE_UTC)) / 6e7 AS delay
    FROM aircraft_legs WHERE DEPARTURE_UTC IS NOT NULL
), most AS (
    SELECT * FROM legs
    QUALIFY row_number() OVER (PARTITION BY ORIGIN_AIRPORT, DEPARTURE_UTC ORDER BY delay DESC, LEG_ID) = 1
)
SELECT legs.LEG_ID, most.LEG_ID AS last_leg_id, most.delay AS last_delay_minutes,
    (epoch_us(legs.DEPARTURE_UTC) - epoch_us(most.DEPARTURE_UTC)) / 6e7 AS minutes_ago
FROM legs ASOF LEFT JOIN most ON legs.ORIGIN_AIRPORT = most.ORIGIN_AIRPORT AND legs.DEPARTURE_UTC > most.DEPARTURE_UTC
"""

# Every arrival is tried as the busiest moment: how many stays hold it?
_PARKING = """
WITH once AS (
    SELECT * EXCLUDE (LEG_ID), min(LEG_ID) AS LEG_ID FROM aircraft_legs
    WHERE TAIL_NUMBER IS NOT NULL AND DEPARTURE_UTC IS NOT NULL AND ARRIVAL_UTC IS NOT NULL GROUP BY ALL
), followed AS (
    SELECT DESTINATION_AIRPORT AS AIRPORT, ARRIVAL_UTC AS since, lead(ORIGIN_AIRPORT) OVER w AS origin, lead(DEPARTURE_UTC) OVER w AS until
    FROM once WINDOW w AS (PARTITION BY TAIL_NUMBER ORDER BY DEPARTURE_UTC, LEG_ID)
), stays AS (SELECT * FROM followed WHERE origin = AIRPORT AND until > since
), parked AS (
    SELECT a.AIRPORT, a.since, count(*) AS n FROM (SELECT DISTINCT AIRPORT, since FROM stays) a
    JOIN stays b ON a.AIRPORT = b.AIRPORT AND b.since <= a.since AND a.since < b.until GROUP BY ALL
)
SELECT AIRPORT, (SELECT count(*) FROM stays WHERE stays.AIRPORT = parked.AIRPORT) AS stays, max(n) AS peak_aircraft,
    arg_min(since, (-n, since)) AS peak_start
FROM parked GROUP BY AIRPORT
"""

_CUBE = BASE_CTES + """
SELECT CASE WHEN grouping(AIRLINE, ORIGIN_STATE, ORIGIN_AIRPORT, MONTH) = 15 THEN 'total' ELSE concat_ws('+',
        CASE WHEN grouping(AIRLINE) = 0 THEN 'AIRLINE' END, CASE WHEN grouping(ORIGIN_STATE) = 0 THEN 'ORIGIN_STATE' END,
        CASE WHEN grouping(ORIGIN_AIRPORT) = 0 THEN 'ORIGIN_AIRPORT' END, CASE WHEN grouping(MONTH) = 0 THEN 'MONTH' END
    ) END AS level, AIRLINE, ORIGIN_STATE, ORIGIN_AIRPORT, MONTH, count(*) AS flights,
    count(DISTINCT TAIL_NUMBER) AS aircraft, avg(IS_DELAYED) AS delayed_rate, avg(ARRIVAL_DELAY) AS avg_arrival_delay
FROM modeling GROUP BY GROUPING SETS (
    (), (AIRLINE), (MONTH), (AIRLINE, MONTH),
    (ORIGIN_STATE), (AIRLINE, ORIGIN_STATE), (ORIGIN_STATE, MONTH), (AIRLINE, ORIGIN_STATE, MONTH),
    (ORIGIN_STATE, ORIGIN_AIRPORT), (AIRLINE, ORIGIN_STATE, ORIGIN_AIRPORT),
    (ORIGIN_STATE, ORIGIN_AIRPORT, MONTH), (AIRLINE, ORIGIN_STATE, ORIGIN_AIRPORT, MONTH)
)"""

_CONDITION_VALUES = ", ".join(f"'{name}=' || {name} AS {name}" for name in CONDITION_COLUMNS)
_CONDITIONS = BASE_CTES + f""",
named AS (SELECT IS_DELAYED, {_CONDITION_VALUES} FROM modeling)
SELECT list_sort(list_filter([{', '.join(CONDITION_COLUMNS)}], lambda c: c IS NOT NULL)) AS conditions,
  count(*) AS flights, avg(IS_DELAYED) AS delayed_rate,
  avg(IS_DELAYED) / nullif((SELECT avg(IS_DELAYED) FROM modeling), 0) AS lift
FROM named GROUP BY CUBE ({', '.join(CONDITION_COLUMNS)})
HAVING count(*) / (SELECT count(*) FROM modeling) >= {MIN_SHARE} AND grouping({', '.join(CONDITION_COLUMNS)}) < 255"""

_PLANNED = "epoch(try_cast(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE)) / 60 + SCHEDULED_DEPARTURE_MINUTES"
_CONGESTION = BASE_CTES + f""",
planned AS (SELECT RECORD_ID, ORIGIN_AIRPORT, {_PLANNED} AS t FROM modeling),
gone AS (SELECT ORIGIN_AIRPORT, DEPARTURE_DELAY, {_PLANNED} + greatest(DEPARTURE_DELAY, 0) AS t FROM ({_row_features('fl')}) WHERE DEPARTURE_DELAY IS NOT NULL),
counted AS (
    SELECT a.ORIGIN_AIRPORT, a.t, count(*) AS n, avg(DEPARTURE_DELAY) AS delay
    FROM (SELECT DISTINCT ORIGIN_AIRPORT, t FROM planned) a
    JOIN gone ON a.ORIGIN_AIRPORT = gone.ORIGIN_AIRPORT AND gone.t >= a.t - 180 AND gone.t < a.t GROUP BY ALL
)
SELECT RECORD_ID, coalesce(n, 0) AS departures, delay AS avg_departure_delay FROM planned LEFT JOIN counted USING (ORIGIN_AIRPORT, t)
"""

ORACLE_QUERIES: dict[str, str] = {
    "scan_airlines": BASE_CTES + "SELECT * FROM al",
    "scan_airports": BASE_CTES + "SELECT * FROM ap",
    "scan_first_n": BASE_CTES + "SELECT * FROM fl ORDER BY RECORD_ID LIMIT 250000",
    "ingest_flights": BASE_CTES + "SELECT * FROM fl",
    "write_report_csv": BASE_CTES + "SELECT * FROM ap ORDER BY IATA_CODE",
    "table_shapes": BASE_CTES + "SELECT * FROM (" + " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {s}) AS rows, {len(sc.fields)} AS columns, "
        f"[{', '.join(repr(f.name) for f in sc.fields)}] AS column_names"
        for s, n, sc in (("al", "airlines", AIRLINES_SCHEMA), ("ap", "airports", AIRPORTS_SCHEMA), ("fl", "flights", FLIGHTS_SCHEMA))
    ) + ")",
    "duplicate_rows": _DUPS,
    "column_profile": _COLUMN_PROFILE,
    "flag_rates": BASE_CTES + "SELECT avg(CANCELLED)::DOUBLE AS cancelled_rate, avg(DIVERTED)::DOUBLE AS diverted_rate FROM fl",
    "delay_describe": _DESCRIBE,
    "validate_tables": _validate(),
    "top_missing_columns": _COLUMN_PROFILE.replace("SELECT * FROM (", "SELECT \"column\", missing, missing_pct, CAST(row_number() OVER (ORDER BY missing_pct DESC, position) AS INTEGER) AS rank FROM (", 1)
    + " WHERE table_name = 'flights' QUALIFY rank <= 20 ORDER BY rank",
    "missing_value_strategy": _missing_strategy(),
    "many_to_one_check": BASE_CTES + "SELECT 'airlines' AS table_name, IATA_CODE AS code, count(*) AS copies FROM al GROUP BY IATA_CODE HAVING count(*) > 1 "
    "UNION ALL SELECT 'airports', IATA_CODE, count(*) FROM ap GROUP BY IATA_CODE HAVING count(*) > 1",
    "enrich_flights": BASE_CTES + "SELECT * FROM enriched",
    "join_row_audit": BASE_CTES + f"SELECT (SELECT count(*) FROM fl) AS rows_before, (SELECT count(*) FROM enriched) AS rows_after, {len(_FLIGHT_COLS)} AS columns_before, {len(_ENRICH_COLS)} AS columns_after",
    "unmatched_codes": BASE_CTES + """, used AS (
  SELECT 'airline' AS role, AIRLINE AS code FROM fl UNION ALL SELECT 'origin', ORIGIN_AIRPORT FROM fl UNION ALL SELECT 'destination', DESTINATION_AIRPORT FROM fl)
SELECT role, code, count(*) AS flights, count(*) / (SELECT count(*) FROM fl)::DOUBLE AS share FROM used u
WHERE NOT EXISTS (SELECT 1 FROM al WHERE u.role = 'airline' AND al.IATA_CODE IS NOT DISTINCT FROM u.code)
  AND NOT EXISTS (SELECT 1 FROM ap WHERE u.role <> 'airline' AND ap.IATA_CODE IS NOT DISTINCT FROM u.code)
GROUP BY role, code""",
    "completed_flights": _COMPLETED_FLIGHTS,
    "clock_minutes": BASE_CTES + f"SELECT RECORD_ID, SCHEDULED_DEPARTURE, SCHEDULED_ARRIVAL, SCHEDULED_DEPARTURE_MINUTES, SCHEDULED_ARRIVAL_MINUTES FROM ({_flight_features})",
    "departure_period": BASE_CTES + f"SELECT RECORD_ID, SCHEDULED_DEPARTURE_MINUTES, DEPARTURE_PERIOD FROM ({_flight_features})",
    "delay_label": BASE_CTES + f"SELECT RECORD_ID, ARRIVAL_DELAY, CAST(IS_DELAYED AS INTEGER) AS IS_DELAYED FROM ({_flight_features})",
    "route_key": BASE_CTES + f"SELECT RECORD_ID, ORIGIN_AIRPORT, DESTINATION_AIRPORT, ROUTE FROM ({_flight_features})",
    "distance_category": BASE_CTES + f"SELECT RECORD_ID, DISTANCE, DISTANCE_CATEGORY FROM ({_flight_features})",
    "busy_route_flag": BASE_CTES + ", " + _FLIGHT_ROUTE_COUNTS + " SELECT ROUTE, flights, (SELECT cutoff FROM fcut) AS cutoff, CASE WHEN flights >= (SELECT cutoff FROM fcut) THEN 'sim' ELSE 'nao' END AS IS_BUSY_ROUTE FROM frc",
    "modeling_features": BASE_CTES + ", " + _FLIGHT_ROUTE_COUNTS + f" SELECT {', '.join('fc.' + c for c in _FLIGHT_COLS + _DERIVED)}, CASE WHEN frc.flights >= (SELECT cutoff FROM fcut) THEN 'sim' ELSE 'nao' END AS IS_BUSY_ROUTE FROM fc LEFT JOIN frc ON fc.ROUTE = frc.ROUTE",
    "incremental_modeling_table": BASE_CTES + "SELECT * FROM modeling",
    "leakage_safe_features": BASE_CTES + f"SELECT RECORD_ID, {', '.join(MODEL_FEATURES)}, IS_DELAYED FROM modeling",
    "label_prevalence": BASE_CTES + "SELECT count(*) AS rows, avg(IS_DELAYED) AS delayed_rate FROM modeling",
    "table_preview": BASE_CTES + "SELECT * FROM modeling ORDER BY RECORD_ID LIMIT 5",
    "origin_volume_percentile": BASE_CTES + f"SELECT ORIGIN_AIRPORT, flights, {_pct('flights')} AS pct_rank FROM (SELECT ORIGIN_AIRPORT, count(*) AS flights FROM modeling WHERE ORIGIN_AIRPORT IS NOT NULL GROUP BY ORIGIN_AIRPORT)",
    "airline_delay_summary": BASE_CTES + _ranked(_airline_summary(), "avg_arrival_delay DESC, AIRLINE"),
    "airport_criticality": BASE_CTES + _criticality(),
    "route_summary": BASE_CTES + _routes(),
    "top_airlines": BASE_CTES + "SELECT * FROM (" + _ranked(_airline_summary(), "avg_arrival_delay DESC, AIRLINE") + ") WHERE rank <= 15",
    "top_critical_airports": BASE_CTES + "SELECT *, rank <= 10 AS labelled FROM (" + _criticality() + ") WHERE rank <= 20",
    "top_routes": BASE_CTES + "SELECT * FROM (" + _routes() + ") WHERE rank <= 15",
    "delay_rate_by_month": BASE_CTES + "SELECT MONTH, count(*) AS flights, avg(IS_DELAYED) AS delayed_rate FROM modeling WHERE MONTH IS NOT NULL GROUP BY MONTH ORDER BY MONTH",
    "delay_rate_by_weekday": BASE_CTES + "SELECT DAY_OF_WEEK, count(*) AS flights, avg(IS_DELAYED) AS delayed_rate FROM modeling WHERE DAY_OF_WEEK IS NOT NULL GROUP BY DAY_OF_WEEK ORDER BY DAY_OF_WEEK",
    "delay_rate_by_period": BASE_CTES + "SELECT DEPARTURE_PERIOD, count(*) AS flights, avg(IS_DELAYED) AS delayed_rate FROM modeling WHERE DEPARTURE_PERIOD IS NOT NULL GROUP BY DEPARTURE_PERIOD ORDER BY DEPARTURE_PERIOD",
    "cancellation_summary": BASE_CTES + "SELECT CANCELLATION_REASON AS reason, count(*) AS flights, CAST(row_number() OVER (ORDER BY count(*) DESC, CANCELLATION_REASON NULLS LAST) AS INTEGER) AS rank FROM enriched WHERE CANCELLED = 1 GROUP BY CANCELLATION_REASON",
    "delay_cause_summary": BASE_CTES + "SELECT *, CAST(row_number() OVER (ORDER BY avg_minutes DESC NULLS LAST, cause) AS INTEGER) AS rank FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS cause, avg({c}) AS avg_minutes FROM enriched" for c in CAUSE_COLUMNS) + ")",
    "carrier_delay_causes": BASE_CTES + "SELECT AIRLINE, cause, flights, avg_minutes, CASE WHEN total > 0 THEN coalesce(s, 0) / total END AS minutes_share FROM ("
    + " UNION ALL ".join(
        f"SELECT AIRLINE, '{c}' AS cause, count({c}) AS flights, avg({c}) AS avg_minutes, sum({c}) AS s, "
        + "(" + " + ".join(f"coalesce(sum({d}), 0)" for d in CAUSE_COLUMNS) + ") AS total FROM fl WHERE AIRLINE IS NOT NULL GROUP BY AIRLINE"
        for c in CAUSE_COLUMNS
    ) + ")",
    "route_delay_trend": BASE_CTES + """, y AS (SELECT ROUTE, count(*) AS route_flights, avg(IS_DELAYED) AS route_delayed_rate FROM modeling
  WHERE ROUTE IS NOT NULL AND MONTH IS NOT NULL GROUP BY ROUTE HAVING count(*) >= 1000),
m AS (SELECT ROUTE, MONTH, count(*) AS flights, avg(IS_DELAYED) AS delayed_rate FROM modeling WHERE ROUTE IS NOT NULL AND MONTH IS NOT NULL GROUP BY ROUTE, MONTH)
SELECT m.ROUTE, MONTH, flights, delayed_rate, route_delayed_rate, delayed_rate - route_delayed_rate AS rate_gap FROM m JOIN y ON m.ROUTE = y.ROUTE""",
    "delay_histogram": _HIST,
    "delay_density": _DENSITY,
    "classification_metrics": _METRICS,
    "roc_auc": _AUC,
    "confusion_matrix": _CONFUSION,
    "roc_curve": _ROC,
    "schedule_features": _SCHEDULE,
    "airport_delay_at_departure": _LAST_DELAY,
    "peak_parking_demand": _PARKING,
    "airport_congestion_features": _CONGESTION,
    "delay_cube": _CUBE,
    "delay_conditions": _CONDITIONS,
    "streaming_airline_delay_summary": BASE_CTES + "SELECT AIRLINE, count(*) AS flights, avg(ARRIVAL_DELAY) AS avg_arrival_delay, avg(CASE WHEN ARRIVAL_DELAY > 15 THEN 1 ELSE 0 END) AS delayed_rate FROM fl WHERE coalesce(CANCELLED, 0) = 0 AND coalesce(DIVERTED, 0) = 0 AND ARRIVAL_DELAY IS NOT NULL GROUP BY AIRLINE",
    "streaming_cancellation_counts": BASE_CTES + "SELECT CANCELLATION_REASON AS reason, count(*) AS flights FROM fl WHERE CANCELLED = 1 GROUP BY CANCELLATION_REASON",
    "streaming_delay_rate_by_month": BASE_CTES + "SELECT MONTH, count(*) AS flights, avg(IS_DELAYED) AS delayed_rate FROM modeling GROUP BY MONTH ORDER BY MONTH",
}
