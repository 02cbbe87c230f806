import duckdb

from tarmac.plans import reports

# Connections of consecutive legs per aircraft and day, counted by a self-contained query.
ROTATION_SQL = """
with once as (
    select * exclude (LEG_ID), min(LEG_ID) as LEG_ID from legs
    where TAIL_NUMBER is not null and DEPARTURE_UTC is not null and ARRIVAL_UTC is not null group by all
), paired as (
    select DESTINATION_AIRPORT as airport, lead(ORIGIN_AIRPORT) over day as next_origin,
        greatest(epoch(ARRIVAL_UTC) - epoch(SCHEDULED_ARRIVAL_UTC), 0) / 60 as late_in,
        lead(greatest(epoch(DEPARTURE_UTC) - epoch(SCHEDULED_DEPARTURE_UTC), 0) / 60) over day as late_out
    from once window day as (partition by TAIL_NUMBER, YEAR, MONTH, DAY order by DEPARTURE_UTC, LEG_ID)
)
select airport, count(*), count(*) filter (least(late_in, late_out) > 0), sum(least(late_in, late_out))
from paired where airport = next_origin group by 1 order by 1
"""


def test_rotation_delay_matches_sql(spark, data_root):
    path = f"{data_root}/sf0.01"
    legs = f"create view legs as select * from read_parquet('{path}/aircraft_legs.parquet')"
    base = duckdb.connect()
    base.execute(legs)
    expected = base.execute(ROTATION_SQL).fetchall()
    got = sorted(tuple(r)[:4] for r in reports.tail_rotation_delay(spark, path).collect())
    assert len(got) == len(expected) > 10
    for mine, theirs in zip(got, expected):
        assert mine[:3] == theirs[:3] and abs(mine[3] - theirs[3]) < 1e-6
