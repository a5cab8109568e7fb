"""paddock: motorsport results analytics as Spark DataFrame jobs.

Landed feed documents are flattened into de-duplicated driver, team, race and
result tables; from those, Spark jobs compute standings, wins, points
progression, consistency, reliability and efficiency, plus the career, team
and season views of a results dashboard -- for every driver, team and season
in one distributed run.
"""

__version__ = "0.1.0"
