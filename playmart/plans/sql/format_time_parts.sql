SELECT ts, start_time, hour, day FROM play_times
