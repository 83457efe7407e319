"""DuckDB SQL equivalents of the label queries."""

from galeframe.queries.inputs_sql import (
    TURBINE_READINGS,
    TIMESTAMPED_READINGS,
    NON_NULL_SPEEDS,
    LABELS,
    MONTH_AND_HOUR,
    TIMESTAMPED_METER,
)
from galeframe.queries.sensors_sql import FEATURE_LIST, SENSOR_FEATURES


def latest_reading_sql(meter: str, readings: str, limited: bool = True) -> str:
    """Build SQL to as-of join each ``meter`` row to its latest reading, with a 65-minute tolerance if ``limited``."""
    return f"""
    with best as (
        select * from ({readings})
        qualify row_number() over (partition by plant_name, dt order by turbine_id desc nulls last, row_id desc) = 1
    ), matches as (
        select meter_row_id, best.* exclude (plant_name)
        from ({meter}) m asof join best on m.plant_name = best.plant_name and m.end_datetime >= best.dt
        where not {limited} or dt >= end_datetime - interval 65 minutes
    )
    select * from ({meter}) left join matches using (meter_row_id)
    """


MONTH_PARITY_SPLIT = f"""
select meter_row_id, plant_name, end_datetime, energy_kwh,
    if((month(end_datetime) in (1, 3, 5, 7, 9, 11)) = (train_months = 'odd'), 'train', 'holdout') as split
from ({LABELS}) join plants using (plant_name) where train_months in ('odd', 'even')
"""

TRAINING_LABELS = (
    f"select * exclude (split) from ({MONTH_PARITY_SPLIT}) where split = 'train'"
)

PLANT_INPUT_CHECK = f"""
with names as (
    select plant_name from plants union select plant_name from turbine_readings
    union select plant_name from meter_readings
), listed as (
    select distinct plant_name, unnest(workbook_names) as file_name from plants
), counts as (
    select plant_name,
        (select count(dt) from turbine_readings r where r.plant_name = n.plant_name) as dated_readings,
        (select count(*) from listed l join workbook_files using (file_name) where l.plant_name = n.plant_name)
            as workbooks_found,
        (select count(*) from ({TRAINING_LABELS}) t where t.plant_name = n.plant_name) as training_rows
    from names n
)
select plant_name,
    case when sensor_source is null then 'unlisted'
        when coalesce(train_months, '') not in ('odd', 'even') then 'bad_train_months'
        when sensor_source = 'workbook' and coalesce(len(workbook_names), 0) = 0 then 'no_workbook_list'
        when if(sensor_source = 'workbook', workbooks_found, dated_readings) = 0 then 'no_sensor_data'
        when training_rows = 0 then 'no_labels' else 'ok' end as status,
    dated_readings, workbooks_found, training_rows
from counts left join plants using (plant_name)
"""

TRAINING_SET = f"""
select meter_row_id, plant_name, end_datetime, energy_kwh, row_id, turbine_id, dt, {FEATURE_LIST}
from ({latest_reading_sql(TRAINING_LABELS, SENSOR_FEATURES)})
"""

METER_ASOF_JOIN = latest_reading_sql(TIMESTAMPED_METER, TIMESTAMPED_READINGS)

METER_ASOF_JOIN_UNLIMITED = f"""
select meter_row_id, plant_name, end_datetime, row_id, dt, wind_speed_mps,
    date_sub('second', dt, end_datetime) as age_seconds
from ({latest_reading_sql(TIMESTAMPED_METER, TIMESTAMPED_READINGS, limited=False)})
"""

METER_TURBINE_ASOF_JOIN = f"""
select meter_row_id, turbine_id, row_id, dt, wind_speed_mps, wind_direction_degree
from ({TIMESTAMPED_METER}) m join ({TURBINE_READINGS}) r
    on m.plant_name = r.plant_name and dt between end_datetime - interval 65 minutes and end_datetime
qualify row_number() over (partition by meter_row_id, turbine_id order by dt desc, row_id desc) = 1
"""

METER_INTERVAL_WIND = f"""
select m.*, count(row_id) as readings, count(distinct turbine_id) as turbines, avg(wind_speed_mps) as mean_speed,
    min(wind_speed_mps) as min_speed, max(wind_speed_mps) as max_speed
from ({TIMESTAMPED_METER}) m left join ({NON_NULL_SPEEDS}) r
    on m.plant_name = r.plant_name and dt >= end_datetime - interval 1 hour and dt < end_datetime
group by all
"""

ASOF_MATCH_COVERAGE = f"""
select plant_name, strftime(end_datetime, '%Y-%m') as year_month, count(*) as labels,
    count(*) filter (age <= 3900) as matched, count(*) filter (age > 3900) as stale,
    count(*) filter (age is null) as never_seen, avg(age) filter (age <= 3900) as mean_age_seconds
from (select *, date_sub('microsecond', dt, end_datetime) / 1e6 as age
    from ({latest_reading_sql(LABELS, TIMESTAMPED_READINGS, limited=False)}))
group by all
"""

POWER_CURVE_BINS = f"""
select plant_name, floor(wind_speed_mps * 2) / 2 as bin_start, count(*) as pairs,
    avg(energy_kwh) as mean_kwh, stddev_samp(energy_kwh) as std_kwh
from ({latest_reading_sql(LABELS, TIMESTAMPED_READINGS)}) where wind_speed_mps >= 0 and wind_speed_mps < 25 group by all
"""

# Max-min formula for isotonic regression: fit(i) = max over j <= i of min over k >= i of the mean of bins j..k.
MONOTONE_POWER_CURVE = f"""
with bins as (
    select *, sum(pairs) over upward as pairs_so_far, sum(pairs * mean_kwh) over upward as energy_so_far
    from ({POWER_CURVE_BINS}) window upward as (partition by plant_name order by bin_start)
), runs as (
    select plant_name, own.bin_start, own.pairs, low.bin_start as first_bin,
        min((high.energy_so_far - low.energy_so_far + low.pairs * low.mean_kwh)
            / (high.pairs_so_far - low.pairs_so_far + low.pairs)) as least_mean
    from bins own join bins low using (plant_name) join bins high using (plant_name)
    where low.bin_start <= own.bin_start and own.bin_start <= high.bin_start group by all
)
select plant_name, bin_start, pairs, max(least_mean) as fitted_kwh from runs group by all
"""

YIELD_BASELINE_ERROR = f"""
with labels as (select *, hour(end_datetime) as hour from ({MONTH_PARITY_SPLIT})),
constants as (
    select plant_name, count(*) as training_rows, greatest(avg(energy_kwh), 0) as constant
    from labels where split = 'train' group by all
), hours as (
    select plant_name, hour, greatest(avg(energy_kwh), 0) as hourly from labels where split = 'train' group by all
)
select plant_name, training_rows, count(*) as holdout_rows, sqrt(avg((constant - energy_kwh) ^ 2)) as constant_rmse,
    sqrt(avg((coalesce(hourly, constant) - energy_kwh) ^ 2)) as hourly_rmse,
    avg(abs(coalesce(hourly, constant) - energy_kwh)) as hourly_mae
from labels join constants using (plant_name) left join hours using (plant_name, hour)
where split = 'holdout' group by all
"""

METER_GAPS = f"""
with meter as ({TIMESTAMPED_METER}), steps as (
    select plant_name, end_datetime as last_seen,
        lead(end_datetime) over (partition by plant_name order by end_datetime) as next_seen
    from (select distinct plant_name, end_datetime from ({LABELS}))
)
select s.*, date_sub('second', last_seen, next_seen) as gap_seconds, count(meter_row_id) as empty_readings
from steps s left join (select * from meter where energy_kwh is null) m
    on m.plant_name = s.plant_name and end_datetime > last_seen and end_datetime < next_seen
where next_seen > last_seen + interval 1 hour group by all
"""

CURTAILED_HOURS = f"""
select meter_row_id, plant_name, end_datetime, wind_speed_mps, energy_kwh, fitted_kwh as expected_kwh
from (select *, floor(wind_speed_mps * 2) / 2 as bin_start from ({latest_reading_sql(LABELS, TIMESTAMPED_READINGS)}))
join (select *, max(fitted_kwh) over (partition by plant_name) as top from ({MONOTONE_POWER_CURVE}))
    using (plant_name, bin_start)
where fitted_kwh > 0 and fitted_kwh >= top / 4 and energy_kwh < fitted_kwh / 2
"""

EXPECTED_YIELD_CLIMATOLOGY = f"""
select plant_name, {MONTH_AND_HOUR}, count(*) as speeds, avg(fitted_kwh) as expected_kwh
from (select *, floor(wind_speed_mps * 2) / 2 as bin_start from ({NON_NULL_SPEEDS}))
join ({MONOTONE_POWER_CURVE}) using (plant_name, bin_start) group by all
"""
