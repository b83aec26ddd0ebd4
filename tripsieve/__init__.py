"""Turn landed trip files into validated, auditable Bronze, Silver and Gold tables on Spark."""

from tripsieve.spec import Contract, Field, Period, Rule, Run

__all__ = ["Contract", "Field", "Period", "Rule", "Run"]
