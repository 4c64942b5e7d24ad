-- uses: conversion_adjustments
SELECT click_id, conversion_name, conversion_time, adjusted_value FROM conversion_adjustments
