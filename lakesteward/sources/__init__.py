"""Storage access for the lake, the warehouse and the cluster's shared scratch directory."""
