"""Jobs for the pod inventory and request placement."""
