SELECT ts, week, month, year, week_day FROM play_times
