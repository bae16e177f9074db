"""cinelift: catalogue search and recommendation as Spark jobs.

The service this library serves answers three kinds of request: title searches (word and
word-pair TF-IDF ranked by cosine), "more like this" recommendations (lift of what a movie's
fans like over a seed-specific baseline audience) and mood-aware prompts for a language model.
Every job here takes whole tables of requests and answers all of them in one Spark plan.

Layout:

- ``functions``: column expressions (text cleaning, id checks, display fields).
- ``sources``: readers and writers for the raw tables, CSV files and JSON bodies.
- ``operators``: DataFrame-to-DataFrame building blocks (likes, lift, title index, search,
  prompts, completion, sessions, sketches, models).
- ``plans``: named jobs of ``(spark, tables_dir)`` that read the raw tables and return results.
- ``streaming``: Structured Streaming versions of the request and event jobs.
"""

__version__ = "0.1.0"
