"""Models for sentiment, forecasting, curve shapes, themes and word segmentation."""
