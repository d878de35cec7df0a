SELECT dt, day_type, start_week_dt, end_week_dt FROM calendar
