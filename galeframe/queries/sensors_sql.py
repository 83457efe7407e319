"""DuckDB SQL equivalents of the sensor queries."""

from galeframe.conventions import FEATURE_COLS, HISTORY_FEATURES, MEASUREMENT_COLS
from galeframe.queries.inputs_sql import (
    TURBINE_READINGS,
    TIMESTAMPED_READINGS,
    MEANS,
    MONTH_AND_HOUR,
    PLANT_WINDOW,
    READINGS,
    TURBINE_WINDOW,
    clip_speeds_sql,
    linear_fill_sql,
    speed_history_sql,
)

FEATURE_LIST = ", ".join(FEATURE_COLS)
NULLABLE_FEATURES = (
    *MEASUREMENT_COLS,
    "wind_dir_sin",
    "wind_dir_cos",
    *HISTORY_FEATURES,
    "wind_x_hour_sin",
)

CALENDAR_PARTS = f"""{MONTH_AND_HOUR}, (isodow(dt) - 1)::int as dayofweek, if(isodow(dt) > 5, 1, 0) as is_weekend,
    sin(2 * pi() * hour(dt) / 24) as hour_sin, cos(2 * pi() * hour(dt) / 24) as hour_cos,
    wind_speed_mps * sin(2 * pi() * hour(dt) / 24) as wind_x_hour_sin"""
BEARING_PARTS = """sin(radians(wind_direction_degree)) as wind_dir_sin,
    cos(radians(wind_direction_degree)) as wind_dir_cos"""

SPEED_QUANTILE_BOUNDS = f"""
select plant_name, count(wind_speed_mps) as speeds,
    quantile_cont(wind_speed_mps, 0.01) as lower_bound, quantile_cont(wind_speed_mps, 0.99) as upper_bound
from ({READINGS}) group by all
"""

SPEED_WINSORIZE = f"""
select row_id, plant_name, raw.wind_speed_mps, limited.wind_speed_mps as clipped_speed
from ({READINGS}) raw join ({clip_speeds_sql(READINGS)}) limited using (row_id, plant_name)
"""

CALENDAR_FEATURES = f"select row_id, {CALENDAR_PARTS} from ({READINGS})"

SPEED_HISTORY = f"select *, {speed_history_sql()} from ({TIMESTAMPED_READINGS})"

SPEED_LAG_FEATURES = f"""
select row_id, plant_name, turbine_id, dt, wind_speed_mps, wind_speed_mps_lag1, wind_speed_mps_lag24
from ({SPEED_HISTORY})
"""

SPEED_ROLLING_STATS = f"""
select row_id, plant_name, turbine_id, dt, roll_mean_24h, roll_std_24h, roll_max_24h, roll_min_24h
from ({SPEED_HISTORY})
"""

SPEED_TRAILING_DAY_STATS = f"""
select row_id, count(wind_speed_mps) over frame as speeds, avg(wind_speed_mps) over frame as roll_mean_24h,
    stddev_samp(wind_speed_mps) over frame as roll_std_24h, max(wind_speed_mps) over frame as roll_max_24h,
    min(wind_speed_mps) over frame as roll_min_24h
from ({TURBINE_READINGS})
window frame as (partition by plant_name, turbine_id order by epoch_us(dt) range 86399999999 preceding)
"""

TURBINE_VOCABULARY = f"""
select plant_name, turbine_id, 'turbine_' || turbine_id as indicator_name,
    (row_number() over (partition by plant_name order by turbine_id) - 1)::int as indicator_index,
    count(*) as readings, starts_with(turbine_id, 'WTG') as is_scenario
from ({TURBINE_READINGS}) group by plant_name, turbine_id
union all
select plant_name, 'WTG_UNKNOWN', 'turbine_WTG_UNKNOWN', null, 0, true
from ({TIMESTAMPED_READINGS}) group by plant_name having count(*) filter (starts_with(turbine_id, 'WTG')) = 0
"""

INDICATOR_COUNTS = f"""
select plant_name, count(distinct turbine_id)::int as indicator_count from ({TIMESTAMPED_READINGS}) group by all
"""

TURBINE_ONE_HOT = f"""
select row_id, plant_name, indicator_count, indicator_index, indicator_name
from ({TIMESTAMPED_READINGS}) join ({INDICATOR_COUNTS}) using (plant_name)
left join ({TURBINE_VOCABULARY}) using (plant_name, turbine_id)
"""

READING_TIME_ORDER = """
select row_id, row_number() over (order by dt nulls last, row_id) as time_position,
    row_number() over (order by plant_name, turbine_id nulls last, dt nulls last, row_id) as series_position
from turbine_readings
"""

HOURLY_MEANS = f"""
select plant_name, date_trunc('hour', dt) as dt, count(*) as readings, {MEANS} from ({TIMESTAMPED_READINGS}) group by all
"""

HOURLY_RESAMPLE = f"""
with hours as ({HOURLY_MEANS})
select plant_name, dt, coalesce(readings, 0) as readings, wind_speed_mps, wind_direction_degree
from (select plant_name, unnest(generate_series(min(dt), max(dt), interval 1 hour)) as dt from hours group by 1)
left join hours using (plant_name, dt)
"""

TURBINE_HOURLY_FEATURES = f"""
with hours as (
    select plant_name, turbine_id, date_trunc('hour', dt) as dt, {MEANS} from ({TURBINE_READINGS}) group by all
), grid as (
    select plant_name, turbine_id, unnest(generate_series(min(dt), max(dt), interval 1 hour)) as dt
    from hours group by 1, 2
)
select plant_name, turbine_id, dt, wind_speed_mps,
    {speed_history_sql("partition by plant_name, turbine_id order by dt")}
from grid left join hours using (plant_name, turbine_id, dt)
"""

GAP_INTERPOLATION = f"""
select row_id, plant_name, wind_speed_mps, wind_direction_degree
from ({linear_fill_sql(TIMESTAMPED_READINGS, MEASUREMENT_COLS, fill_start=False)})
"""

BACKWARD_FORWARD_FILL = f"""
select *, coalesce(backward_filled, forward_filled) as filled from (
    select row_id, plant_name,
        first_value(wind_speed_mps ignore nulls)
            over ({PLANT_WINDOW} rows between current row and unbounded following) as backward_filled,
        last_value(wind_speed_mps ignore nulls) over ({PLANT_WINDOW} rows unbounded preceding) as forward_filled
    from ({TIMESTAMPED_READINGS})
)
"""

TURBINE_TIME_INTERPOLATION = f"""
select row_id,
    coalesce(wind_speed_mps, p.v + (n.v - p.v) * (epoch_us(dt) - p.t) / nullif(n.t - p.t, 0), p.v, n.v)
        as wind_speed_mps,
    known is null as was_missing
from (
    select *, last_value(known ignore nulls) over ({TURBINE_WINDOW} rows unbounded preceding) as p,
        first_value(known ignore nulls) over ({TURBINE_WINDOW} rows between current row and unbounded following) as n
    from (select *, if(wind_speed_mps is null, null, struct_pack(t := epoch_us(dt), v := wind_speed_mps)) as known
        from ({TURBINE_READINGS}))
)
"""

UNFILLED_FEATURES = f"""
select *, {CALENDAR_PARTS}, {BEARING_PARTS}, {speed_history_sql()} from ({clip_speeds_sql(READINGS)}) where dt is not null
"""

SENSOR_FEATURES = f"""
select row_id, plant_name, turbine_id, dt, month, hour, dayofweek, {FEATURE_LIST}
from ({linear_fill_sql(UNFILLED_FEATURES, NULLABLE_FEATURES)})
"""

SENSOR_OUTAGES = f"""
with readings as ({TURBINE_READINGS}), steps as (
    select plant_name, turbine_id, dt as last_seen,
        lead(dt) over (partition by plant_name, turbine_id order by dt) as next_seen
    from (select distinct plant_name, turbine_id, dt from readings where wind_speed_mps is not null)
)
select s.*, date_sub('second', last_seen, next_seen) as gap_seconds, count(r.row_id) as empty_readings
from steps s left join (select * from readings where wind_speed_mps is null) r
    on r.plant_name = s.plant_name and r.turbine_id = s.turbine_id and r.dt > last_seen and r.dt < next_seen
where next_seen > last_seen + interval 65 minutes group by all
"""

READINGS_WITH_LATE_FLAG = f"""
select *, turbine_id is not null and coalesce(max(dt) over (
        partition by plant_name, turbine_id order by row_id rows between unbounded preceding and 1 preceding
    ) > dt, false) as is_late,
    turbine_id is not null and dt is not null
        and row_id > min(row_id) over (partition by plant_name, turbine_id, dt) as is_repeat
from ({READINGS})
"""

SENSOR_QUALITY_REPORT = f"""
select plant_name, count(*) as readings, count(distinct turbine_id) as turbines,
    count(*) - count(dt) as undated, count(*) - count(turbine_id) as no_turbine,
    count(*) - count(wind_speed_mps) as missing_speed,
    count(*) - count(wind_direction_degree) as missing_direction,
    count(*) filter (is_repeat) as repeats, count(*) filter (is_late) as late
from ({READINGS_WITH_LATE_FLAG}) group by all
"""

FROZEN_SENSOR_RUNS = f"""
select plant_name, turbine_id, wind_speed_mps, min(dt) as first_dt, max(dt) as last_dt, count(*) as readings
from (
    select *, row_number() over ({TURBINE_WINDOW})
        - row_number() over (partition by plant_name, turbine_id, wind_speed_mps order by dt, row_id) as run
    from ({TURBINE_READINGS}) where wind_speed_mps is not null
)
group by plant_name, turbine_id, wind_speed_mps, run having count(*) >= 6
"""

TURBINE_ID_VARIANTS = f"""
select plant_name, turbine_id,
    first_value(turbine_id)
        over (partition by plant_name, upper(trim(turbine_id, ' ')) order by readings desc, turbine_id) as usual_id,
    readings, is_scenario
from ({TURBINE_VOCABULARY}) where readings > 0 qualify turbine_id <> usual_id
"""

TURBINE_SPEED_BIAS = f"""
with hours as (
    select plant_name, turbine_id, date_trunc('hour', dt) as hour, avg(wind_speed_mps) as speed
    from ({TURBINE_READINGS}) where wind_speed_mps >= 0 and wind_speed_mps < 25 group by all
), differences as (
    select *, speed - avg(speed) over (
        partition by plant_name, hour rows between unbounded preceding and unbounded following exclude current row
    ) as difference
    from hours
)
select plant_name, turbine_id, count(*) as hours, avg(difference) as bias_mps, sqrt(avg(difference ^ 2)) as rmse_mps
from differences where difference is not null group by all
"""
