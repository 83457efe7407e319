"""DuckDB SQL for the expected final output of the streaming jobs."""

from galeframe.queries.inputs_sql import (
    TURBINE_READINGS,
    TIMESTAMPED_READINGS,
    FEED,
    LABELS,
    MEANS,
    MONTH_AND_HOUR,
    TURBINE_WINDOW,
    speed_history_sql,
)
from galeframe.queries.labels_sql import latest_reading_sql
from galeframe.queries.sensors_sql import HOURLY_MEANS

STREAM_FEED_INGEST = f"""
select distinct message_id, plant_name, turbine_id, dt, wind_speed_mps, wind_direction_degree
from ({FEED}) where plant_name is not null and dt is not null
"""

STREAM_HOURLY_MEANS = HOURLY_MEANS

STREAM_CLIMATOLOGY = f"""
select plant_name, {MONTH_AND_HOUR}, count(*) as messages, {MEANS} from ({STREAM_FEED_INGEST}) group by all
"""

STREAM_ROLLING_FEATURES = f"""
select plant_name, turbine_id, row_id, dt, wind_speed_mps,
    last_value(wind_speed_mps ignore nulls) over ({TURBINE_WINDOW}) as last_known_speed, {speed_history_sql()}
from ({TURBINE_READINGS}) qualify lead(row_id) over ({TURBINE_WINDOW}) is null
"""

STREAM_METER_ASOF_JOIN = f"""
select meter_row_id, plant_name, end_datetime, energy_kwh, row_id, dt, wind_speed_mps
from ({latest_reading_sql(LABELS, TIMESTAMPED_READINGS)})
"""

STREAM_SENSOR_COVERAGE = f"""
with moments as (
    select plant_name, dt, count(*) as readings,
        dt > lag(dt) over (partition by plant_name order by dt) + interval 65 minutes as opens
    from ({TIMESTAMPED_READINGS}) group by plant_name, dt
)
select plant_name, min(dt) as first_dt, max(dt) as last_dt, sum(readings)::bigint as readings
from (select *, count(*) filter (opens) over (partition by plant_name order by dt) as period from moments)
group by plant_name, period
"""
