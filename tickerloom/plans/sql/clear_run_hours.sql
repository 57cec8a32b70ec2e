SELECT * FROM stock ANTI JOIN {{_runs}} USING (hour_key)
