"""The pipelines, composed from operators.

Each public function of the form ``name(spark, base, ...)`` reads the named
tables under the folder ``base`` and returns a lazy DataFrame; functions whose
job includes publishing tables take an explicit output folder.
"""
