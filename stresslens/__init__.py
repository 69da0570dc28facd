"""stresslens: Spark jobs for student stress survey analytics.

Cleans and validates raw survey answers, scales them, reports on cohorts, segments and
bands, trains and tunes a random-forest stress classifier, parses lab tables of films
and grades, and counts words in text arriving in a watched folder, all as DataFrame,
Spark SQL, Spark ML and Structured Streaming jobs.
"""

__version__ = "0.1.0"
