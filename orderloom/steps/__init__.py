"""Individual pipeline steps, each applied in isolation to a full input table.

Use these to debug a report value by inspecting the output of a single filter, join or conversion.
Most call the same code as the jobs. `dealer_labels`, `load_day_windows` and `load_month_windows`
instead reimplement, per row, logic that the jobs evaluate inside a larger rule or once per run.
"""
