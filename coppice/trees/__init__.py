"""Training, storing, scoring, inspecting and pruning decision trees and forests."""
