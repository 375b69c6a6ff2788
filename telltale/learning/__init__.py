"""Models built on mined features: classifiers, clusters and dependency trees."""
