"""Structured Streaming jobs.

Each job is a class that stores its tables in an `output` folder. Its `start` method takes the input
streams or folder and returns the running query. If `every` sets a trigger interval, such as
"1 minute", the query keeps running; otherwise it processes the available data and stops. When
restarted with the same folder, it resumes without losing or duplicating rows.

Functions that take `tables` stream all available files of the input tables and return the result
table. When rerun with the same `output`, they read only the files added since the previous run.

Late rows are never dropped, so there are no watermarks. Per-payment state is stored in tables,
which keeps the streaming state small. The jobs compact those tables incrementally, and each
micro-batch reads only the ID ranges it affects.
"""
