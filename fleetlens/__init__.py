"""Analytics over the history of a fleet of Spark jobs on Kubernetes."""

__version__ = "0.2.0"
