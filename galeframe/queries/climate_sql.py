"""DuckDB reference queries for the climatology and scenario jobs."""

from galeframe.queries.inputs_sql import (
    TIMESTAMPED_READINGS,
    NON_NULL_SPEEDS,
    MEANS,
    MONTH_AND_HOUR,
    READINGS,
    TIMESTAMPED_METER,
    clip_speeds_sql,
    linear_fill_sql,
)
from galeframe.queries.sensors_sql import (
    BEARING_PARTS,
    CALENDAR_PARTS,
    FEATURE_LIST,
    INDICATOR_COUNTS,
    NULLABLE_FEATURES,
    SENSOR_FEATURES,
    TURBINE_VOCABULARY,
)

WIND_CLIMATOLOGY = f"""
select plant_name, {MONTH_AND_HOUR}, count(*) as readings, {MEANS}
from ({clip_speeds_sql(READINGS)}) where dt is not null group by all
"""

CIRCULAR_CLIMATOLOGY = f"""
with cells as (
    select plant_name, {MONTH_AND_HOUR}, count(*) as bearings,
        avg(sin(radians(wind_direction_degree))) as mean_sin, avg(cos(radians(wind_direction_degree))) as mean_cos
    from ({TIMESTAMPED_READINGS}) where wind_direction_degree is not null group by all
)
select * exclude (bearing),
    case when steadiness < 1e-6 then null when bearing >= 360 - 1e-6 then 0 else bearing end as mean_direction
from (select *, sqrt(mean_sin ^ 2 + mean_cos ^ 2) as steadiness,
    fmod(degrees(atan2(mean_sin, mean_cos)), 360) as bearing from cells)
"""

FORECAST_CALENDAR = f"""
select plant_name, dt, {MONTH_AND_HOUR}
from (select *, unnest(generate_series(timestamp '2024-04-01', timestamp '2025-03-31 23:00', interval 1 hour)) as dt
    from plants)
where (month(dt) in (1, 3, 5, 7, 9, 11)) = (forecast_months is not distinct from 'odd')
"""

CLIMATOLOGY_COVERAGE = f"""
select plant_name, strftime(dt, '%Y-%m') as year_month, count(*) as forecast_hours,
    count(*) - count(support) as unsupported_hours, min(coalesce(support, 0)) as min_support,
    max(coalesce(support, 0)) as max_support
from ({FORECAST_CALENDAR})
left join (select plant_name, {MONTH_AND_HOUR}, count(*) as support from ({NON_NULL_SPEEDS}) group by all)
    using (plant_name, month, hour)
group by all
"""

DAY_AHEAD_CLIMATOLOGY = f"""
select meter_row_id, m.plant_name, end_datetime, cutoff, count(row_id) as speeds,
    avg(wind_speed_mps) as wind_speed_mps
from (select *, end_datetime::date - interval 9 hours as cutoff from ({TIMESTAMPED_METER})) m
left join ({NON_NULL_SPEEDS}) r on m.plant_name = r.plant_name and month(dt) = month(end_datetime)
    and hour(dt) = hour(end_datetime) and dt <= cutoff
group by all
"""

WIND_CLIMATOLOGY_ERROR = f"""
with speeds as ({NON_NULL_SPEEDS}), bounds as (
    select plant_name, quantile_cont(wind_speed_mps, [0.01, 0.99]) as bounds
    from speeds where dt < '2024-01-01' group by all
), limited as (
    select plant_name, dt, {MONTH_AND_HOUR}, least(greatest(wind_speed_mps, bounds[1]), bounds[2]) as speed
    from speeds left join bounds using (plant_name)
), forecasts as (
    select plant_name, month, hour, avg(speed) as forecast from limited where dt < '2024-01-01' group by all
), actuals as (
    select plant_name, month, hour, dt::date as day, avg(speed) as actual
    from limited where dt >= '2024-01-01' group by all
)
select plant_name, count(*) as test_hours, count(forecast) as scored_hours, avg(forecast - actual) as bias,
    avg(abs(forecast - actual)) as mae, sqrt(avg((forecast - actual) ^ 2)) as rmse
from actuals left join forecasts using (plant_name, month, hour) group by all
"""

FUTURE_BASE = f"""
with means as (select plant_name, month, hour, {MEANS} from ({SENSOR_FEATURES}) group by all), usual as (
    select plant_name, dt, wind_speed_mps, wind_direction_degree
    from ({FORECAST_CALENDAR}) left join means using (plant_name, month, hour)
    where plant_name in (select plant_name from means)
)
select plant_name, dt, {FEATURE_LIST} from (
    select *, {CALENDAR_PARTS}, {BEARING_PARTS}, wind_speed_mps as wind_speed_mps_lag1,
        wind_speed_mps as wind_speed_mps_lag24, wind_speed_mps as roll_mean_24h, 0::double as roll_std_24h,
        wind_speed_mps as roll_max_24h, wind_speed_mps as roll_min_24h
    from usual
)
"""

SCENARIOS = f"""
select plant_name, turbine_id, indicator_index, indicator_count
from ({TURBINE_VOCABULARY}) join ({INDICATOR_COUNTS}) using (plant_name) where is_scenario
"""

SCENARIO_EXPANSION = f"""
select plant_name, dt, turbine_id, indicator_index, indicator_count
from ({FORECAST_CALENDAR}) join ({SCENARIOS}) using (plant_name)
"""

UNFILLED_SCENARIOS = (
    f"select * from ({FUTURE_BASE}) join ({SCENARIOS}) using (plant_name)"
)

SCENARIO_MATRIX = f"""
select plant_name, dt, turbine_id, indicator_index, indicator_count, {FEATURE_LIST}
from ({linear_fill_sql(UNFILLED_SCENARIOS, NULLABLE_FEATURES, "partition by plant_name order by dt, turbine_id")})
"""
