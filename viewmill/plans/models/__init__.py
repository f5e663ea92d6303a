"""Models for media similarity, segmentation, engagement prediction and forecasting next week's plays."""
