import datetime as dt
from decimal import Decimal

SHIFT_SCHEMA = ("entry_id bigint, worker_id string, date date, in_minute int, out_minute int, "
                "lunch_minutes int, agency string, position string")
RATE_SCHEMA = ("rate_id bigint, worker_id string, base_rate decimal(8,2), role string, agency string, "
               "markup decimal(6,4), effective_date date")


def hm(s):
    h, m = s.split(":")
    return int(h) * 60 + int(m)


def week_of_shifts(worker, agency, monday, t_in, t_out, lunch=60, start_id=1, days=5):
    """Shifts Monday to Friday (or ``days`` days) from ``monday``."""
    return [(start_id + i, worker, monday + dt.timedelta(days=i), hm(t_in), hm(t_out), lunch, agency, None)
            for i in range(days)]


def shifts_df(spark, rows):
    return spark.createDataFrame(rows, SHIFT_SCHEMA)


def rates_df(spark, rows):
    return spark.createDataFrame([tuple(Decimal(str(v)) if isinstance(v, float) else v for v in r) for r in rows],
                                 RATE_SCHEMA)


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}
