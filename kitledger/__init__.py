"""A Spark data warehouse for a shop that sells kits: order and catalog loads, data checks, reports and streaming."""
