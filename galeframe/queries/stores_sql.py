"""DuckDB SQL for the expected final contents of the stored tables."""

from galeframe.conventions import HISTORY_FEATURES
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
from galeframe.queries.sensors_sql import READINGS_WITH_LATE_FLAG

SENSOR_HISTORY_STORE = f"""
select plant_name, strftime(dt, '%Y-%m') as year_month, count(*) as readings, count(wind_speed_mps) as speeds,
    count(distinct turbine_id) as turbines, min(dt) as first_dt, max(dt) as last_dt,
    avg(wind_speed_mps) as mean_speed
from ({TIMESTAMPED_READINGS}) group by all
"""

SENSOR_FEED_UPSERT = f"""
with history as (
    select * from ({TURBINE_READINGS})
    qualify row_number() over (partition by plant_name, turbine_id, dt order by row_id desc) = 1
), feed as (
    select * from ({FEED}) where plant_name is not null and turbine_id is not null and dt is not null
    qualify row_number() over (partition by plant_name, turbine_id, dt order by received_at desc, message_id desc) = 1
)
select plant_name, turbine_id, dt,
    if(message_id is null, history.wind_speed_mps, feed.wind_speed_mps) as wind_speed_mps,
    if(message_id is null, history.wind_direction_degree, feed.wind_direction_degree) as wind_direction_degree,
    case when message_id is null then 'kept' when row_id is null then 'inserted' else 'updated' end as merge_action,
    message_id
from history full join feed using (plant_name, turbine_id, dt)
"""

METER_RESTATEMENT_UPSERT = f"""
select plant_name, end_datetime, max(l.meter_row_id) as meter_row_id,
    arg_max(l.energy_kwh, l.meter_row_id) as energy_kwh, arg_min(l.energy_kwh, l.meter_row_id) as first_energy_kwh,
    count(*) as versions
from ({LABELS}) l group by all
"""

CLIMATOLOGY_INCREMENTAL_UPDATE = f"""
select plant_name, {MONTH_AND_HOUR}, count(*) as readings, count(*) filter (dt >= '2024-01-01') as new_readings,
    {MEANS}
from ({TIMESTAMPED_READINGS}) group by all
"""

LATE_READING_FEATURE_REFRESH = f"""
select row_id, is_late, {", ".join(HISTORY_FEATURES)} from (
    select *, {speed_history_sql()}, bool_or(is_late) over ({TURBINE_WINDOW} rows 24 preceding) as is_affected
    from ({READINGS_WITH_LATE_FLAG}) where dt is not null and turbine_id is not null
) where is_affected
"""
