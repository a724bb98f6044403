"""Jobs: read the source tables of a folder and run the operators.

Every job takes ``(spark, source_dir)`` first; ``as_of`` defaults to the
programme's report date. Jobs that store results take ``output_dir``; when
it is omitted they use :func:`cardscope.session.output_root`.
"""
