"""Models trained on order lines: pricing, repeat purchases, segmentation, recommendations and demand."""
