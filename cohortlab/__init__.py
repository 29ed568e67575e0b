"""cohortlab: Spark DataFrame jobs that turn raw multi-hospital cohort feeds into evaluated models.

Modules are organised by role:

* ``cohortlab.functions`` - column expressions (text repair, number parsing, clamps).
* ``cohortlab.operators`` - DataFrame -> DataFrame building blocks (quantiles, imputation,
  de-duplication, profiling, joins, encoders, scalers, splits, metrics, kNN, PCA, networks).
* ``cohortlab.sources`` - table readers and writers.
* ``cohortlab.plans`` - end-to-end jobs composed from the operators (cleaning, cohort
  building, feature preparation, model training and evaluation).
* ``cohortlab.streaming`` - Structured Streaming versions of the incremental jobs.
* ``cohortlab.jobs`` - named jobs with a ``(spark, data_dir)`` signature over the cohort tables.
"""

__version__ = "0.1.0"
