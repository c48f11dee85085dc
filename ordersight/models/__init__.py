"""Bad-review risk models built on Spark MLlib, with baselines and evaluation."""
