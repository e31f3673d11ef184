"""sanitas: Spark jobs for cleaning, loading, checking and scoring health data.

Three families of jobs share one small library of DataFrame operators:

* ``plans.lab`` repairs and validates raw lab-result feeds file by file, gating
  each file as a whole, and produces de-duplicated reports and error lists.
* ``plans.register`` loads, merges, profiles, audits and reconciles an
  immunisation register delivered as daily extracts.
* ``plans.survey`` scores questionnaire responses against their answer keys.

Every job takes a ``SparkSession`` and paths, builds a declarative plan from
Spark's built-in expressions and returns a DataFrame.
"""

__version__ = "0.1.0"
