"""marquee: movie-catalogue analytics on Spark.

Load delivered movie lines or typed catalogue records, clean them, and run
the catalogue's reports (decade blockbusters, actor-actress pairs, stable
people, award counts and many more) as lazy DataFrame plans made of
Spark's built-in operators.
"""

__version__ = "0.1.0"
