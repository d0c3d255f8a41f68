"""Reports and batch jobs. Each public function takes ``(spark, source, ...)``
where ``source`` is a folder of source tables or a :class:`Tables`, plus
keyword parameters with the defaults of the report, and returns a DataFrame."""
