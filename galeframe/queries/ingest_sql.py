"""DuckDB reference queries for the ingest jobs."""

from galeframe.queries.inputs_sql import (
    FEED,
    METER,
    PARSED_VALUES,
    READINGS,
    extract_time_part_sql,
)

SHEET_COLUMN_MAPPING = r"""
select sheet_id, row_no, plant_name, sheet_name,
    cells[dt_at] as dt_text, cells[speed_at] as speed_text, cells[direction_at] as direction_text
from sheet_rows join (
    select sheet_id, list_position(cells, 'Date/Time') as dt_at,
        list_position(cells, e'Nacelle\nWind Speed\n[m/s]') as speed_at,
        list_position(cells, e'Nacelle\nWind Direction\n[deg]') as direction_at
    from sheet_rows where row_no = 6
) using (sheet_id)
where row_no > 6 and dt_at > 0 and speed_at > 0 and direction_at > 0
"""

SHEET_ROW_CLEANING = f"""
select sheet_id, row_no,
    case when coalesce(trim(dt_text, ' '), '') = '' then 'blank' when dt_text ilike '%summation%' then 'summary'
        when dt is null then 'bad_time' else 'kept' end as status,
    dt, if(dt is null, null, wind_speed_mps) as wind_speed_mps,
    if(dt is null, null, wind_direction_degree) as wind_direction_degree
from (select *, {PARSED_VALUES} from ({SHEET_COLUMN_MAPPING}))
"""

FEED_TYPE_COERCION = f"""
select distinct message_id, dt, if(dt is null, null, {extract_time_part_sql("dt_text", 3)} <> '') as had_zone,
    wind_speed_mps, wind_direction_degree
from ({FEED})
"""

SENSOR_SOURCE_UNION = f"""
select 'table' as source, row_id, null::bigint as message_id, * exclude (row_id) from ({READINGS})
union all
select 'feed', null, message_id, plant_name, turbine_id, dt, wind_speed_mps, wind_direction_degree from ({FEED})
"""

METER_LOAD = f"""
select meter_row_id, plant_name, end_datetime, month(end_datetime)::int as month, energy_kwh,
    case when end_datetime is null then 'no_time' when energy_kwh is null then 'no_label'
        else 'labelled' end as status
from ({METER})
"""
