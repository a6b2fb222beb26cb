"""User segmentation."""
