"""DuckDB SQL for the conformed input tables, and SQL fragments shared across queries."""

from collections.abc import Sequence

PLANT_WINDOW = "partition by plant_name order by turbine_id nulls last, dt, row_id"
TURBINE_WINDOW = "partition by plant_name, turbine_id order by dt, row_id"

NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
TIMESTAMP_PATTERN = (
    r"(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)[ T]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)"
    r"(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?"
)


def finite_or_null_sql(expr: str) -> str:
    return f"case when isfinite({expr}) then {expr} end"


def parse_number_sql(column: str) -> str:
    number = finite_or_null_sql(f"try_cast({column} as double)")
    return f"case when regexp_full_match(trim({column}, ' '), '{NUMBER_PATTERN}') then {number} end"


def extract_time_part_sql(column: str, group: int) -> str:
    """Build SQL to extract the date (1), time (2) or UTC offset (3) from a timestamp string, or '' if unmatched."""
    return f"regexp_extract(trim({column}, ' '), '^{TIMESTAMP_PATTERN}$', {group})"


def parse_timestamp_sql(column: str) -> str:
    date, time, offset = (extract_time_part_sql(column, group) for group in (1, 2, 3))
    normalized = f"replace({date}, '/', '-') || ' ' || left({time} || ':00', 8)"
    return f"""case when {date} < '0001' then null when {offset} = '' then try_cast({normalized} as timestamp)
        else timezone('Asia/Seoul', try_cast({normalized} || {offset} as timestamptz)) end"""


def speed_history_sql(window: str = TURBINE_WINDOW) -> str:
    """Build SQL for the lag and rolling feature columns, which are null when ``turbine_id`` is null."""
    frame = f"({window} rows 23 preceding)"
    columns = {
        "wind_speed_mps_lag1": f"lag(wind_speed_mps, 1) over ({window})",
        "wind_speed_mps_lag24": f"lag(wind_speed_mps, 24) over ({window})",
        "roll_mean_24h": f"avg(wind_speed_mps) over {frame}",
        "roll_std_24h": f"stddev_samp(wind_speed_mps) over {frame}",
        "roll_max_24h": f"max(wind_speed_mps) over {frame}",
        "roll_min_24h": f"min(wind_speed_mps) over {frame}",
    }
    return ", ".join(
        f"if(turbine_id is null, null, {expr}) as {name}"
        for name, expr in columns.items()
    )


def linear_fill_sql(
    source: str,
    columns: Sequence[str],
    window: str = PLANT_WINDOW,
    fill_start: bool = True,
) -> str:
    """Build SQL to linearly interpolate nulls in ``columns`` of ``source`` by row position within each plant."""

    def interpolate_column(name: str) -> str:
        position = f"if({name} is null, null, place)"
        prev_val, prev_pos = (
            f"last_value({expr} ignore nulls) over behind" for expr in (name, position)
        )
        next_val, next_pos = (
            f"first_value({expr} ignore nulls) over ahead" for expr in (name, position)
        )
        linear = f"{prev_val} + ({next_val} - {prev_val}) * (place - {prev_pos}) / nullif({next_pos} - {prev_pos}, 0)"
        return f"coalesce({name}, {linear}, {prev_val}, {next_val if fill_start else 'null'}) as {name}"

    return f"""
    select * exclude (place) replace ({", ".join(map(interpolate_column, columns))})
    from (select *, row_number() over ({window}) as place from ({source}))
    window behind as (partition by plant_name order by place rows unbounded preceding),
        ahead as (partition by plant_name order by place rows between current row and unbounded following)
    """


def clip_speeds_sql(source: str) -> str:
    """Build SQL to clip the wind speeds in ``source`` to each plant's 1st and 99th percentiles."""
    return f"""
    select * exclude (bounds) replace (
        if(wind_speed_mps is null, null, least(greatest(wind_speed_mps, bounds[1]), bounds[2])) as wind_speed_mps)
    from (select *, quantile_cont(wind_speed_mps, [0.01, 0.99]) over (partition by plant_name) as bounds
        from ({source}))
    """


READINGS = f"""
select row_id, plant_name, turbine_id, dt, {finite_or_null_sql("wind_speed_mps")} as wind_speed_mps,
    {finite_or_null_sql("wind_direction_degree")} as wind_direction_degree
from turbine_readings
"""
TIMESTAMPED_READINGS = f"select * from ({READINGS}) where dt is not null"
TURBINE_READINGS = f"{TIMESTAMPED_READINGS} and turbine_id is not null"
NON_NULL_SPEEDS = f"{TIMESTAMPED_READINGS} and wind_speed_mps is not null"

METER = f"""
select meter_row_id, plant_name, timezone('Asia/Seoul', end_datetime) as end_datetime,
    {finite_or_null_sql("energy_kwh")} as energy_kwh
from meter_readings
"""
TIMESTAMPED_METER = f"select * from ({METER}) where end_datetime is not null"
LABELS = f"{TIMESTAMPED_METER} and energy_kwh is not null"

PARSED_VALUES = f"""{parse_timestamp_sql("dt_text")} as dt, {parse_number_sql("speed_text")} as wind_speed_mps,
    {parse_number_sql("direction_text")} as wind_direction_degree"""
FEED = f"select message_id, received_at, plant_name, turbine_id, dt_text, {PARSED_VALUES} from sensor_feed"

MEANS = "avg(wind_speed_mps) as wind_speed_mps, avg(wind_direction_degree) as wind_direction_degree"
MONTH_AND_HOUR = "month(dt)::int as month, hour(dt)::int as hour"
