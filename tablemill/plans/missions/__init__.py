"""Jobs for space mission data from tab-separated exports."""
