"""Dormitory room and student data: validated loads, four reports and their exports."""
