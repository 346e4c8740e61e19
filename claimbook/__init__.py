"""Healthcare revenue-cycle analytics on PySpark: claims, denials, receivables and budgets."""

__version__ = "0.1.0"
